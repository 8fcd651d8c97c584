"""Jobs over the corpus tables, one function of (spark, root) each.

`root` holds `<table>.parquet`. Every job reads its tables whole and returns one
row per document or piece with counts and digests of what its operator made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.decontamination import find_benchmark_passages
from holdwise.llm.features import held_out
from holdwise.llm.licenses import find_licenses
from holdwise.llm.near_duplicates import join_similar
from holdwise.llm.packing import default_vocabulary, pack_documents
from holdwise.llm.quality_classifier import score_quality, train_quality
from holdwise.llm.quality_rules import judge_quality
from holdwise.llm.ranked_search import rank_documents
from holdwise.llm.resampling import resample
from holdwise.llm.sharding import balanced_shards
from holdwise.llm.substrings import remove_repeats
from holdwise.llm.toxicity import grade_toxicity, train_toxicity
from holdwise.llm.vector_duplicates import link_vectors
from holdwise.session import work_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table, in a session that has a folder for checkpoints."""
    work_dir(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = pack_documents(documents(spark, root), default_vocabulary())
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document as repeats, and a digest of the rest."""
    return remove_repeats(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stems from benchmark items, and from which."""
    found = find_benchmark_passages(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document is kept."""
    return judge_quality(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "common_distance")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices named in each document."""
    found = find_licenses(documents(spark, root))
    starts, labels = F.col("places.word"), F.sort_array(F.array_distinct("places.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(labels, "notices")), ",").alias("labels"), "score")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document; shards have equal row counts."""
    return balanced_shards(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "linked")


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether the model could have learned from it."""
    docs = documents(spark, root)
    return score_quality(docs, train_quality(docs, labels(spark, root))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of abuse in every document."""
    docs = documents(spark, root)
    return grade_toxicity(docs, train_toxicity(docs, labels(spark, root)))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return join_similar(documents(spark, root))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that share most words with each benchmark item."""
    return rank_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of embeddings that nearly agree."""
    work_dir(spark)
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts."""
    return resample(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id", "n_features", "weight", "score", "rank")
