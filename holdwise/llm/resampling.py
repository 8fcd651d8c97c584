"""Draw documents whose words are distributed like those of a target collection.

Word n-grams fall into hash buckets. A bucket that is more common in the target
than in the corpus raises the weight of the documents that hold it. The highest
weights after adding Gumbel noise are an importance sample without replacement.

A text is read as UTF-8 bytes: a table of 256 bytes lower-cases letters and
blanks separators, a split yields the words, and a checksum seeded with that of
the words before extends an n-gram by one word. Each task counts its buckets,
and Spark adds the counts up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import floor, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def ngram_buckets(text: str | None) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every run of one to three words."""
    words = (text or "").encode().translate(NORMAL).split()
    spaced = [b" " + word for word in words]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced[1:], ones))
    threes = list(map(crc32, spaced[2:], twos))
    return len(words), [code % BUCKETS for codes in (ones, twos, threes) for code in codes]


def bucket_counts(texts: DataFrame) -> Counter[int]:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(ngram_buckets(text.as_py())[1])
        yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["bucket", "count"])

    counts = texts.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    return Counter({row["bucket"]: row["count"] for row in counts.collect()})


def bucket_gains(corpus: Counter[int], target: Counter[int]) -> list[int]:
    """Thousandths of the log ratio of the smoothed shares that a bucket has in target and corpus."""
    wider, narrower = corpus.total() + BUCKETS, target.total() + BUCKETS
    return [floor(1000 * log((target[b] + 1) * wider / ((corpus[b] + 1) * narrower))) for b in range(BUCKETS)]


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, most like `target` first.

    `docs` needs doc_id and text, `target` text; other columns are ignored.
    The noise follows from `seed` and doc_id, so a repeated draw gives the same documents.

    Returns per row doc_id, n_words, n_features (n-grams), weight, score (weight
    and noise) and rank (from 1 for the highest score, null if not drawn; ties
    go to the smaller doc_id, rows without one last). Null and empty texts have
    no features and weight 0. Repeated rows are drawn one by one. With an empty
    target, rare words weigh most. An empty table gives no rows.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value.__getitem__
        for batch in batches:
            found = [(words, len(buckets), sum(map(gain, buckets))) for words, buckets in (ngram_buckets(text.as_py()) for text in batch["text"])]
            columns = zip(*found) if found else [()] * 3
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *(pa.array(column, pa.int64()) for column in columns)],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).checkpoint()
    drawn = scored.where(F.col("n_words") >= least_words).count() * percent // 100

    # A row's number is its place in its sorted partition, after all rows of the partitions before.
    placed = scored.orderBy(F.col("n_words") < least_words, F.desc("score"), F.asc_nulls_last("doc_id")).withColumn(
        "place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    firsts = [(row["part"], first) for row, first in zip(sizes, accumulate((row["count"] for row in sizes), initial=1))]
    before = docs.sparkSession.createDataFrame(firsts, "part long, first long")
    rank = F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(F.broadcast(before), "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
