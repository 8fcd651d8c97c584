"""Remove passages that repeat across or within documents.

Every position where a window of words can start is a suffix, read as word
hashes. A suffix tree over all of them would not fit anywhere, so it is built
in parts, by prefixes of two lengths:

1. Half a window long. Of each window one such prefix is sampled (the one with
   the smallest hash, which depends on the window alone, so equal windows
   sample equal prefixes). A prefix found once in the corpus has no repeat
   beneath it, and its suffixes are dropped.
2. A whole window long. The suffixes that remain are dealt into groups by this
   prefix, and each group builds its subtree in memory: suffixes in sorted
   order, and the depth to which each agrees with the one before it. Nodes at
   least a window deep are the maximal repeats.

Texts are dealt once into blocks of bounded size. Between steps only packed
hashes and positions travel, and equal suffixes within a block are merged before
they leave it, so a passage found in every document costs a group one entry per
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.words import Words, owners, run_hashes, slices, split_words, word_hashes

BLOCK_BYTES = 2 << 20
GROUP_BYTES = 16 << 20
LAST_ID = np.iinfo(np.int64).max


def sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every `size` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def read_block(table: pa.Table) -> tuple[pa.Table, Words]:
    """The rows of a block in document order, and their words."""
    table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_end"))
    for _, _, buffer, offsets in slices(table["text"], limit=1 << 62):
        return table, split_words(buffer, offsets)
    return table, Words(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(1, np.int64))


def sampled_prefixes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of half windows by start, the sampled one of every window, and those sampled at all.

    A window that would cross into the next text samples 0.
    """
    half = window // 2
    prefixes = run_hashes(word_hashes(words), half)
    spread = window - half + 1
    if len(prefixes) < spread:
        return prefixes, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sample = sliding(prefixes, spread, np.minimum)
    owner = owners(words.bounds)
    sample[owner[: len(sample)] != owner[window - 1 :]] = 0
    around = np.pad(sample, spread - 1)
    return prefixes, sample, prefixes[sliding(around, spread, np.maximum) == prefixes]


def dealt(keys: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the keys that belong to each group, in order."""
    group = (keys % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    present, first = np.unique(group[order], return_index=True)
    yield from zip(present.tolist(), np.split(order, first[1:]))


def table_of(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def joined(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All packed values of a binary column, and the row of each."""
    parts = [np.frombuffer(value, dtype) for value in column.to_pylist()]
    return (np.concatenate(parts) if parts else np.zeros(0, dtype)), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def remove_repeats(docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Drop every word that lies in a window of `window` words seen earlier in the corpus.

    `docs` needs doc_id and text; other columns are ignored. Words are separated
    by ASCII white space. "Earlier" means a smaller doc_id, or the same document
    and an earlier start; windows are those of the input, whatever is removed.

    Returns per row doc_id, text (the words kept, joined by single spaces),
    n_words and n_removed. Null and empty texts have no words and give an empty
    text. Null doc_ids count as the largest; rows that share a doc_id are taken
    in the order of their texts. An empty table gives no rows.
    """
    half = window // 2
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, n_groups = 1 + total // block_bytes, 1 + total // group_bytes
    blocks = docs.select(
        F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(n_blocks)).alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"), "text",
    ).groupBy("block")

    prefix_rows = pa.schema([("group", pa.int64()), ("block", pa.int64()), ("prefixes", pa.binary())])

    def sample(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        seen = np.unique(sampled_prefixes(read_block(table)[1], window)[2])
        return table_of([(g, block, seen[at].tobytes()) for g, at in dealt(seen, n_groups)], prefix_rows)

    shared_rows = pa.schema([("block", pa.int64()), ("prefixes", pa.binary())])

    def shared(table: pa.Table) -> pa.Table:
        """Prefixes that occur in two blocks or more, told to each of them."""
        prefixes, row = joined(table["prefixes"], np.uint64)
        order = np.argsort(prefixes, kind="stable")
        same = prefixes[order][1:] == prefixes[order][:-1]
        repeated = np.zeros(len(prefixes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        ids = table["block"].to_pylist()
        cuts = np.searchsorted(row, np.arange(len(ids) + 1))
        return table_of([(ids[i], prefixes[a:b][repeated[a:b]].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))], shared_rows)

    suffix_rows = pa.schema([("group", pa.int64()), ("block", pa.int64()), ("first", pa.binary()), ("second", pa.binary()),
                             ("doc_id", pa.binary()), ("start", pa.binary()), ("repeats", pa.binary())])

    def suffixes(texts: pa.Table, known: pa.Table) -> pa.Table:
        """The suffixes whose sampled prefix is shared; of equal ones in this block, the first."""
        if not len(texts):
            return table_of([], suffix_rows)
        block = texts["block"][0].as_py()
        texts, words = read_block(texts)
        prefixes, sample, seen = sampled_prefixes(words, window)
        seen, times = np.unique(seen, return_counts=True)
        wanted = np.concatenate([joined(known["prefixes"], np.uint64)[0], seen[times > 1]])
        start = np.flatnonzero((sample != 0) & np.isin(sample, wanted))
        first, second = prefixes[start], prefixes[start + window - half]
        order = np.lexsort((second, first))
        again = np.zeros(len(order), bool)
        again[1:] = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
        repeats, single = start[order[again]], np.sort(order[~again])
        ids = texts["doc_id"].fill_null(LAST_ID).to_numpy()[owners(words.bounds)[start[single]]]
        start, first, second = start[single], first[single], (second[single] >> np.uint64(32)).astype(np.uint32)
        rows = [(g, block, first[at].tobytes(), second[at].tobytes(), ids[at].tobytes(), start[at].astype(np.uint32).tobytes(), b"")
                for g, at in dealt(first ^ second, n_groups)]
        if len(repeats):
            rows.append((block % n_groups, block, b"", b"", b"", b"", repeats.astype(np.uint32).tobytes()))
        return table_of(rows, suffix_rows)

    repeat_rows = pa.schema([("block", pa.int64()), ("starts", pa.binary())])

    def subtree(table: pa.Table) -> pa.Table:
        """Sort a group's suffixes; all but the first below a node a window deep are repeats."""
        first, row = joined(table["first"], np.uint64)
        second, ids, start = (joined(table[c], t)[0] for c, t in (("second", np.uint32), ("doc_id", np.int64), ("start", np.uint32)))
        blocks = table["block"].to_numpy()
        order = np.lexsort((start, blocks[row], ids, second, first))
        depth = np.zeros(len(order), np.int8)
        depth[1:] = first[order][1:] == first[order][:-1]
        depth[1:] += (depth[1:] > 0) & (second[order][1:] == second[order][:-1])
        later = np.zeros(len(order), bool)
        later[order[depth == 2]] = True
        cuts = np.searchsorted(row, np.arange(len(blocks) + 1))
        passed_on = table["repeats"].to_pylist()
        return table_of([(blocks[i], start[a:b][later[a:b]].tobytes() + passed_on[i]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))], repeat_rows)

    kept_rows = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not len(texts):
            return table_of([], kept_rows)
        texts, words = read_block(texts)
        starts = joined(found["starts"], np.uint32)[0].astype(np.int64)
        edges = np.bincount(starts, minlength=len(words.starts) + 1) - np.bincount(starts + window, minlength=len(words.starts) + 1)
        keep = np.cumsum(edges)[:-1] == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
        n_words, n_kept = np.diff(words.bounds), np.diff(kept)
        out = []
        for text, a, b, whole in zip(texts["text"], words.bounds, words.bounds[1:], n_words == n_kept):
            parts = (text.as_py() or "").encode().split()
            out.append(b" ".join(parts if whole else [parts[i] for i in np.flatnonzero(keep[a:b])]))
        return pa.table([texts["doc_id"], pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_words - n_kept, pa.int64())], schema=kept_rows)

    prefixes = blocks.applyInArrow(sample, "group long, block long, prefixes binary")
    known = prefixes.groupBy("group").applyInArrow(shared, "block long, prefixes binary")
    candidates = blocks.cogroup(known.groupBy("block")).applyInArrow(
        suffixes, "group long, block long, first binary, second binary, doc_id binary, start binary, repeats binary")
    repeats = candidates.groupBy("group").applyInArrow(subtree, "block long, starts binary")
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
