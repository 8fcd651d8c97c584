"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept and is written as
Parquet before the next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.decontamination import find_benchmark_passages
from holdwise.llm.near_duplicates import join_similar
from holdwise.llm.packing import default_vocabulary, pack_documents
from holdwise.llm.quality_rules import judge_quality
from holdwise.llm.substrings import remove_repeats
from holdwise.session import fresh_dir


def with_keys(docs: DataFrame, *columns: str) -> DataFrame:
    """The rows as operators take them: a key in place of doc_id, the named columns, and the whole row in one column.

    No two rows share a key, and keys sort rows by doc_id, those without one last.
    Distinct doc_ids serve as they are. If some repeat or are null, rows are
    numbered in the order of doc_id and text. The numbers are written down, as they could change
    if they were computed again.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return rows.select("*", *[f"row.{c}" for c in columns])
    # The last key spreads equal rows over the tasks of the sort.
    ordered = rows.orderBy(F.asc_nulls_last("doc_id"), "row.text", F.monotonically_increasing_id())
    path = fresh_dir(docs.sparkSession, "rows")
    ordered.select(F.monotonically_increasing_id().alias("doc_id"), "row").write.parquet(path)
    return docs.sparkSession.read.parquet(path).select("*", *[f"row.{c}" for c in columns])


def keep(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], *columns: str) -> DataFrame:
    """The rows that `choose` returns, each judged by itself even if it shares its doc_id."""
    rows = with_keys(docs, "text", *columns)
    return rows.join(choose(rows).select("doc_id"), "doc_id", "left_semi").select("row.*")


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return keep(docs, lambda rows: judge_quality(rows).where("kept"), "lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every class of near duplicates, that with the smallest id."""
    return keep(docs, lambda rows: join_similar(rows).where("doc_id = class_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages seen earlier in the corpus; documents without any keep their text as it is.

    Documents of which nothing is left are dropped.
    """
    rows = with_keys(docs, "text")
    cut = remove_repeats(rows).where("n_removed > 0").select("doc_id", F.col("text").alias("rest"))
    text = F.coalesce("rest", "row.text")
    return rows.join(cut, "doc_id", "left").where("rest IS NULL OR rest != ''").select(
        *[{"text": text, "n_chars": F.length(text).cast("long")}.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return keep(docs, lambda rows: find_benchmark_passages(rows, benchmark).where("n_hit = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", reject_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
