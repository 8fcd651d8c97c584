"""Join documents whose sets of word n-grams have a high Jaccard similarity.

1. Texts with equal n-gram sets form a class, and one document stands for it.
2. Documents that share a MinHash band are candidates. Their MinHash values are
   compared a few at a time, and a pair is dropped as soon as its posterior
   probability of reaching the threshold is negligible. This takes a byte per
   value and no texts, so documents that share only boilerplate are parted here.
   Each band returns a spanning forest of the remaining pairs, and documents
   connected by them form a candidate group.
3. Within a candidate group, the n-gram sets of all pairs that pass the same rule
   are compared exactly. Large groups are compared in blocks, each pair of
   blocks in its own task, which returns counts and a spanning forest of the
   links rather than pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.words import owners, run_hashes, scramble, slices, span_hashes, split_words, word_hashes

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_VALUES = 24, 4
STEP = 16
# A pair is dropped below this probability of reaching the threshold.
TOLERANCE = 1e-6
BLOCK_ROWS = 500
# Documents of one band that a task compares by their MinHash values, and rows of small bands in a task.
BAND_ROWS = 4000
TASK_ROWS = 20_000


class Sets(NamedTuple):
    """Distinct n-gram hashes of several texts, sorted within each."""

    bounds: np.ndarray
    hashes: np.ndarray


def shingle_sets(texts: pa.Array, size: int) -> Iterator[Sets]:
    """Texts shorter than `size` words have one n-gram of all their words, empty ones have none."""
    for _, _, buffer, offsets in slices(texts):
        words = split_words(buffer, offsets)
        codes, owner = word_hashes(words), owners(words.bounds)
        runs = run_hashes(codes, size)
        inside = owner[: len(runs)] == owner[size - 1 :]
        lengths = np.diff(words.bounds)
        short = np.flatnonzero((lengths > 0) & (lengths < size))
        runs = np.concatenate([runs[inside], span_hashes(codes, words.bounds[short], words.bounds[short + 1])])
        owner = np.concatenate([owner[: len(inside)][inside], short])
        order = np.lexsort((runs, owner))
        runs, owner = runs[order], owner[order]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        yield Sets(np.searchsorted(owner[new], np.arange(len(offsets))), runs[new])


@lru_cache(maxsize=1)
def factors() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: Sets) -> np.ndarray:
    """MinHash values, one row per text; those of empty sets are all ones."""
    filled = np.flatnonzero(np.diff(sets.bounds))
    found = np.full((len(sets.bounds) - 1, BANDS * BAND_VALUES), 2**64 - 1, np.uint64)
    if len(filled):
        for i, factor in enumerate(factors()):
            found[filled, i] = np.minimum.reduceat(sets.hashes * factor, sets.bounds[filled])
    return found


@lru_cache(maxsize=None)
def least_matches(compared: int, similarity: float) -> int:
    """The fewest equal values with which a pair may still reach the similarity.

    With a uniform prior, the probability that the similarity is at least t
    after m of n equal values is that of at most m successes in n + 1 trials of
    chance t.
    """
    chance, n = 0.0, compared + 1
    for matches in range(compared + 1):
        chance += comb(n, matches) * similarity**matches * (1 - similarity) ** (n - matches)
        if chance >= TOLERANCE:
            return matches
    return compared


def promising(minhash: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs (left[i], right[i]) may still reach the similarity; `minhash` has a column per text."""
    going, matches = np.arange(len(right)), np.zeros(len(right), int)
    for first in range(0, len(minhash), STEP):
        values = minhash[first : first + STEP]
        matches += (values[:, left[going]] == values[:, right[going]]).sum(axis=0)
        enough = matches >= least_matches(first + STEP, similarity)
        going, matches = going[enough], matches[enough]
        if not len(going):
            break
    return going


def spanning_pairs(bands: np.ndarray, minhash: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Promising pairs that connect all texts of a band that promising pairs connect.

    `bands` is sorted. Texts that are connected already are not compared with each other.
    """
    starts = np.flatnonzero(np.diff(bands, prepend=bands[0] - 1))
    heads = np.repeat(starts, np.diff(starts, append=len(bands)))
    places = np.arange(len(bands))
    near = np.zeros(len(bands), bool)
    near[promising(minhash, heads, places, similarity)] = True
    joined = np.flatnonzero(near & (places != heads))
    yield heads[joined], joined
    for start in np.unique(heads[~near]):
        members = np.arange(start, np.searchsorted(heads, start, side="right"))
        reached, left = members[near[members]][1:].tolist(), members[~near[members]]
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            a = np.full(len(left), reached.pop())
            found = promising(minhash, a, left, similarity)
            if len(found):
                yield a[found], left[found]
                reached += left[found].tolist()
                left = np.delete(left, found)


def similar(left: np.ndarray, right: np.ndarray, sets: Sets, marks: np.ndarray, minhash: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text in `left`, those in `right` after it that reach the similarity.

    `sets` holds places in `marks`, a table over all n-grams of the group.
    """
    lengths = np.diff(sets.bounds)
    for a in left:
        others = right[right > a]
        others = others[promising(minhash, np.full(len(others), a), others, similarity)]
        if not len(others):
            continue
        own = sets.hashes[sets.bounds[a] : sets.bounds[a + 1]]
        marks[own] = True
        shared = np.array([np.count_nonzero(marks[sets.hashes[sets.bounds[b] : sets.bounds[b + 1]]]) for b in others])
        marks[own] = False
        # Compared as whole numbers times the union, so that a similarity equal to the threshold counts.
        yield a, others[shared >= similarity * (lengths[a] + lengths[others] - shared) - 1e-9]


def connected(edges: DataFrame) -> DataFrame:
    """Smallest id of every node's connected component, for edges (a, b) of ids.

    In each round every node joins its smallest neighbour, and edges are redrawn
    between what the nodes have joined, so that few of them are left soon.
    """
    edges = edges.distinct().checkpoint()
    ends = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    labels = ends.select("id", F.col("id").alias("group")).checkpoint()
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("parent")).checkpoint()
        redrawn = (
            edges.join(parents, F.col("a") == F.col("node")).select(F.col("parent").alias("a"), "b")
            .join(parents, F.col("b") == F.col("node")).select("a", F.col("parent").alias("b"))
        )
        edges = redrawn.where("a != b").distinct().checkpoint()
        labels = labels.join(parents, F.col("group") == F.col("node"), "left").select("id", F.coalesce("parent", "group").alias("group")).checkpoint()
    return labels


def candidate_groups(classes: DataFrame, similarity: float = SIMILARITY, band_rows: int = BAND_ROWS) -> DataFrame:
    """Group the documents connected by pairs that share a band and may reach the similarity.

    `classes` has id, bands and values (a byte of every MinHash value). Returns
    id and group for every document with such a pair. A band of more than
    `band_rows` documents is split into blocks, and each pair of blocks is a task.
    """
    banded = classes.select("id", F.explode("bands").alias("band"))
    blocks = banded.groupBy("band").agg(F.count("*").alias("rows")).where("rows > 1").select("band", F.ceil(F.col("rows") / band_rows).alias("blocks"))
    tasks = classes.count() * BANDS // TASK_ROWS + 1
    own, other, small = F.col("own"), F.col("other"), F.col("blocks") == 1
    placed = (
        banded.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
        # Pairs of different blocks also cover the pairs within each.
        .withColumn("other", F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: small | (block != own))))
        .select("id", "band", F.when(small, F.pmod(F.xxhash64("band"), F.lit(tasks))).otherwise(F.col("band")).alias("task"),
                F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
    )

    def connect(table: pa.Table) -> pa.Table:
        table = table.sort_by([("band", "ascending"), ("id", "ascending")])
        ids = table["id"].to_numpy()
        values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint8).reshape(len(ids), -1)
        pairs = list(spanning_pairs(table["band"].to_numpy(), np.ascontiguousarray(values.T), similarity))
        return pa.table({"a": ids[np.concatenate([a for a, _ in pairs])], "b": ids[np.concatenate([b for _, b in pairs])]})

    return connected(placed.join(classes.select("id", "values"), "id").groupBy("task", "low", "high").applyInArrow(connect, "a long, b long"))


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, size: int = WORDS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group near duplicates and count the links of each document.

    `docs` needs doc_id and text; other columns are ignored. Two texts are
    linked if the Jaccard similarity of their sets of `size` consecutive words
    is at least `similarity`; texts of fewer words are compared as a whole.

    Returns per row doc_id, class_id (smallest doc_id of all documents connected
    by links or equal sets), same_id (smallest doc_id with an equal set) and
    n_links (other sets that this one is linked to). Null and empty texts have no
    links and are classes of their own. Rows that share a doc_id count as copies
    of one document, whose links are those of its texts together; an empty table gives no rows.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for sets in shingle_sets(batch["text"], size):
                rows = len(sets.bounds) - 1
                values = signatures(sets)
                bands = np.stack([run_hashes(values[:, i : i + BAND_VALUES].ravel(), BAND_VALUES)[::BAND_VALUES] + np.uint64(i)
                                  for i in range(0, values.shape[1], BAND_VALUES)], axis=1)
                filled = np.diff(sets.bounds) > 0
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (sets.hashes, scramble(sets.hashes))]
                keys = np.stack([s[sets.bounds[1:]] - s[sets.bounds[:-1]] for s in sums], axis=1)
                yield pa.record_batch([
                    batch["doc_id"].slice(first, rows).cast(pa.int64()),
                    pa.array([k.tobytes() if f else None for k, f in zip(keys, filled)], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel().view(np.int64))),
                    # The upper bits of a smallest value are mostly zeros.
                    pa.array([row.tobytes() for row in (values >> np.uint64(32)).astype(np.uint8)], pa.binary()),
                ], names=["doc_id", "set", "bands", "values"])
                first += rows

    signed = docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, set binary, bands array<long>, values binary").checkpoint()
    classes = signed.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("values").alias("values")).checkpoint()

    groups = candidate_groups(classes, similarity)

    # Every document goes to each pair of blocks that its own block is part of.
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    placed = groups.join(blocks, "group").select("id", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    paired = placed.join(texts, "id").select("id", "text", "own", "group", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))

    schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("linked", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        """Number of links of every document, and one linked document that connects it to the others."""
        table = table.sort_by("id")
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        parts = list(shingle_sets(table["text"], size))
        minhash = np.ascontiguousarray(np.concatenate([signatures(p) for p in parts]).T)
        known, hashes = np.unique(np.concatenate([p.hashes for p in parts]), return_inverse=True)
        sets = Sets(np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts]))]), hashes)
        marks = np.zeros(len(known), bool)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        forest = []
        sides = [(np.flatnonzero(own == low), np.flatnonzero(own == high))]
        if low != high:
            sides.append(sides[0][::-1])
        for left, right in sides:
            for a, found in similar(left, right, sets, marks, minhash, similarity):
                links[a] += len(found)
                links[found] += 1
                for b in found[root[found] != root[a]]:
                    if root[b] != root[a]:
                        root[root == root[b]] = root[a]
                        forest.append((ids[a], ids[b]))
        some = np.flatnonzero(links)
        edges = np.array(forest, np.int64).reshape(-1, 2)
        return pa.table([np.concatenate([ids[some], edges[:, 0]]), np.concatenate([links[some], np.zeros(len(edges), np.int64)]),
                         pa.array([None] * len(some) + edges[:, 1].tolist(), pa.int64())], schema=schema)

    compared = paired.groupBy("group", "low", "high").applyInArrow(compare, "id long, links long, linked long").checkpoint()
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected(compared.where("linked IS NOT NULL").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    named = classes.select("set", "id").join(links, "id", "left").join(joined, "id", "left")
    return signed.select("doc_id", "set").join(named, "set", "left").select(
        "doc_id", F.coalesce("group", "id", "doc_id").alias("class_id"), F.coalesce("id", "doc_id").alias("same_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
