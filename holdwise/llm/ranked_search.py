"""Rank all documents for each of a set of queries by the words they share.

1. Every document is reduced to the query terms it holds and their counts. From
   these follow the statistics of the whole corpus.
2. Documents are searched in batches. Within a batch, one bitmap per term tells
   which documents hold it; read across the terms of a query, the bitmaps give
   each document's mask of matched terms. Documents are grouped by mask, and the
   highest score possible with a mask follows from its terms alone. Masks are
   evaluated from the highest such score on, until no other can reach the best
   documents found so far.
3. Each task returns its best documents, and Spark ranks them per query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from holdwise.llm.words import owners, slices, split_words, word_hashes
from holdwise.session import fresh_dir

# Queries searched together; their terms are held by every worker.
PART_BYTES = 16 << 20
# Documents whose scores are computed at first; each further step doubles them.
FIRST_DOCUMENTS = 64
NO_ID = np.iinfo(np.int64).max

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Words are runs of ASCII letters, digits and all bytes of other characters.
SEPARATORS = np.array([not (48 <= b <= 57 or 97 <= b <= 122 or b >= 128) for b in range(256)])

Query = tuple[int | None, np.ndarray, np.ndarray]


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed terms of a slice of texts, and where those of each text begin and end."""
    for _, _, buffer, offsets in slices(texts):
        words = split_words(LOWER[buffer], offsets, SEPARATORS)
        yield word_hashes(words), words.bounds


def query_parts(queries: DataFrame, part_bytes: int) -> Iterator[dict[int | None, Counter[int]]]:
    """Terms and their counts by query id, in parts of bounded size."""
    part: dict[int | None, Counter[int]] = {}
    taken = 0
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct().orderBy("item_id")
    for row in rows.toLocalIterator():
        if taken > part_bytes and row["item_id"] not in part:
            yield part
            part, taken = {}, 0
        terms = part.setdefault(row["item_id"], Counter())
        for codes, _ in text_terms(pa.array([row["text"]], pa.string())):
            terms.update(codes.tolist())
        taken += len(row["text"] or "")
    if part:
        yield part


def indexed(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document its number of terms, and places in `known` and counts of those that are there."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            first = 0
            for codes, bounds in text_terms(batch["text"]):
                rows = len(bounds) - 1
                place = np.searchsorted(known, codes)
                place[place == len(known)] = 0
                hit = known[place] == codes
                keys, counts = np.unique(owners(bounds)[hit] * len(known) + place[hit], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(rows + 1) * len(known)).astype(np.int32))
                yield pa.record_batch([
                    batch["doc_id"].slice(first, rows).cast(pa.int64()), pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array((keys % len(known)).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                ], names=["doc_id", "length", "terms", "counts"])
                first += rows

    path = fresh_dir(docs.sparkSession, "terms")
    docs.select("doc_id", "text").mapInArrow(find, "doc_id long, length long, terms array<int>, counts array<int>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Postings(NamedTuple):
    """Documents of a batch by term: those of term t are `docs[bounds[t]:bounds[t + 1]]`, in order.

    `parts` says how much a term adds to a document's score for each unit of its weight.
    """

    ids: np.ndarray
    bounds: np.ndarray
    docs: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, terms: int, documents: int, total: int) -> Postings:
        lengths = batch["length"].to_numpy()
        offsets = batch["terms"].offsets.to_numpy()
        held, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
        order = np.argsort(held, kind="stable")
        docs, counts = np.repeat(np.arange(len(lengths)), np.diff(offsets))[order], counts[order]
        spread = 75 + 25 * lengths * documents // max(total, 1)
        parts = 1_000_000_000 * counts // (1000 * counts + 12 * spread[docs])
        return cls(batch["doc_id"].fill_null(NO_ID).to_numpy(), np.searchsorted(held[order], np.arange(terms + 1)), docs, parts)


def mask_groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group columns of a boolean table that are equal: the columns in order of group, and where each group begins."""
    masks = np.packbits(np.pad(present, ((0, -len(present) % 64), (0, 0))), axis=0).T.copy().view(np.uint64)
    order = np.lexsort(masks.T)
    masks = masks[order]
    return order, np.flatnonzero(np.concatenate([[True], (masks[1:] != masks[:-1]).any(axis=1)]))


def best_of_batch(batch: Postings, terms: np.ndarray, weights: np.ndarray, found: np.ndarray, best: int) -> np.ndarray:
    """Update the best (negative score, doc_id) rows of one query with the documents of a batch."""
    spans = [slice(batch.bounds[term], batch.bounds[term + 1]) for term in terms]
    present = np.zeros((len(terms), len(batch.ids)), bool)
    for row, span in zip(present, spans):
        row[batch.docs[span]] = True
    order, firsts = mask_groups(present)
    highest = weights * np.array([batch.parts[span].max(initial=0) for span in spans])
    limits = highest @ present[:, order[firsts]]
    by_limit = np.argsort(-limits, kind="stable")
    sizes = np.diff(np.concatenate([firsts, [len(order)]]))[by_limit]
    ends = np.cumsum(sizes)

    group, step = 0, FIRST_DOCUMENTS
    while group < len(firsts):
        limit = limits[by_limit[group]]
        if limit <= 0 or (len(found) == best and limit < -found[-1, 0]):
            break
        # Whole groups, of at least `step` documents together.
        last = min(len(firsts), int(np.searchsorted(ends, ends[group] - sizes[group] + step)) + 1)
        docs = np.sort(np.concatenate([order[firsts[g] : firsts[g] + n] for g, n in zip(by_limit[group:last], sizes[group:last])]))
        scores = np.zeros(len(docs), np.int64)
        for row, span, weight in zip(present, spans, weights):
            holding = row[docs]
            scores[holding] += weight * batch.parts[span][np.searchsorted(batch.docs[span], docs[holding])]
        some = scores > 0
        found = np.concatenate([found, np.stack([-scores[some], batch.ids[docs[some]]], axis=1)])
        found = found[np.lexsort(found.T[::-1])[:best]]
        group, step = last, step * 2
    return found


def search_part(docs: DataFrame, part: dict[int | None, Counter[int]], best: int) -> DataFrame:
    """The best documents of every task for each query of one part."""
    known = np.unique(np.array([term for terms in part.values() for term in terms] or [0], np.uint64))
    index = indexed(docs, known)
    documents, total = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.full(len(known), floor(1000 * log(2 * documents + 2)), np.int64)
    for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))
    queries: list[Query] = []
    for item_id, terms in part.items():
        if not terms:
            continue
        places = np.searchsorted(known, np.array(list(terms), np.uint64))
        queries.append((item_id, places, weights[places] * np.array(list(terms.values()), np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        found = [np.zeros((0, 2), np.int64) for _ in queries]
        for batch in batches:
            if len(batch):
                postings = Postings.of(batch, len(known), documents, total)
                found = [best_of_batch(postings, places, weights, rows, best) for (_, places, weights), rows in zip(queries, found)]
        for (item_id, _, _), rows in zip(queries, found):
            yield pa.record_batch([pa.array([item_id] * len(rows), pa.int64()), pa.array(rows[:, 1], mask=rows[:, 1] == NO_ID), pa.array(-rows[:, 0])],
                                  names=["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 20, part_bytes: int = PART_BYTES) -> DataFrame:
    """The `best` highest-scoring documents of every query.

    `docs` needs doc_id and text, `queries` item_id and text; other columns are
    ignored. Terms are runs of letters and digits, compared without ASCII case.
    A document's score adds up the query's terms: the rarer in the corpus, the
    more frequent in the document and the shorter the document, the more each adds.

    Returns item_id, rank (from 1), doc_id and score (above 0). Equal scores are
    ranked by doc_id, rows without one last. Null and empty texts match nothing.
    Repeated documents are ranked one by one. Queries that share an item_id are one
    query with the terms of all, equal rows taken once. Empty tables give no
    rows. Queries of more than `part_bytes` are searched in parts, each of which reads the documents again.
    """
    parts = [search_part(docs, part, best) for part in query_parts(queries, part_bytes)]
    schema = "item_id long, doc_id long, score long"
    found = reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    order = W.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
