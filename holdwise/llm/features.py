"""Hashed sparse features of many documents at once, and bounded training samples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm.words import Words, owners, run_hashes, span_hashes, word_hashes

# Letters count as upper or lower case, digits as digits, other characters as themselves.
SHAPES = np.array([1 if 97 <= b <= 122 or b >= 128 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else b for b in range(256)], np.uint8)


class Sparse(NamedTuple):
    """Row i has the values `values[bounds[i]:bounds[i + 1]]` at the same part of `columns`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.columns] * self.values)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def shape_hashes(words: Words) -> np.ndarray:
    """Hash each word's sequence of character classes, with repeats of a class taken once."""
    shapes = SHAPES[words.buffer]
    new = np.ones(len(shapes) + 1, bool)
    new[1:-1] = shapes[1:] != shapes[:-1]
    new[words.starts] = True
    place = np.concatenate([[0], np.cumsum(new[:-1])])
    return span_hashes(shapes[new[:-1]], place[words.starts], place[words.ends])


def ngrams(codes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `size` words within one text, and their texts."""
    if size == 1:
        return codes, owner
    runs = run_hashes(codes, size) + np.uint64(size)
    inside = owner[: len(runs)] == owner[size - 1 :]
    return runs[inside], owner[: len(runs)][inside]


def hashed_features(words: Words, bits: int, shapes: bool, sizes: tuple[int, ...] = (1, 2)) -> Sparse:
    """Word n-grams of every text, each a column once per text, scaled to unit length."""
    owner = owners(words.bounds)
    views = [word_hashes(words), *([shape_hashes(words)] if shapes else [])]
    parts = [ngrams(codes, owner, size) for codes in views for size in sizes]
    codes, texts = (np.concatenate(x) for x in zip(*parts))
    keys = np.unique((texts.astype(np.uint64) << np.uint64(bits)) | (codes >> np.uint64(64 - bits)))
    bounds = np.searchsorted(keys, np.arange(len(words.bounds), dtype=np.uint64) << np.uint64(bits))
    lengths = np.diff(bounds)
    return Sparse(bounds, (keys & np.uint64((1 << bits) - 1)).astype(np.int64), np.repeat(1 / np.sqrt(np.maximum(lengths, 1)), lengths))


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model learns from; those without an id do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels of at most `rows` labelled documents that are not held out, in one partition."""
    chosen = (
        labels.where(F.col(label).isNotNull() & ~held_out())
        .select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"))
