"""Pack tokenised documents into fixed-length training sequences.

Windows are filled online by the sum-of-squares rule: an array counts the
partly filled windows at every fill level, and each document goes to the level
(or to a new window) that leaves the sum of the squared counts smallest. The
rule steers clear of piling up windows with the same gap, so that later
documents find gaps that fit. Every task packs the documents it reads; nothing
is shuffled, and a lost task is repeated with the same result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space in the sense of that pattern; longer runs are taken out of a text before it is split.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Read a byte-level BPE vocabulary in the `tokenizers` JSON format.

    The vocabulary is run by tiktoken, which gives the same ids several times
    faster. Names of special tokens inside a text are ordinary text.

    The split pattern takes a run of white space as one piece, but leaves its last
    character to a word that follows. Its matcher runs out of memory on a very long run, so
    such a run is cut out at the same places and encoded as a piece by itself.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model.get("added_tokens", ())}
    letters = byte_alphabet()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    split, whole = (tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
                    for pattern in (SPLIT_PATTERN, r"(?s).+"))

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += split(text[done : run.start()]) + whole(text[run.start() : end])
            done = end
        return ids + split(text[done:]) if done else split(text)

    return encode


class SumOfSquares:
    """Windows open in one task, by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(capacity + 1)]

    def place(self, piece: tuple, size: int) -> list | None:
        """Add a piece shorter than a window; returns the window's pieces once it is full.

        Moving a window from level h to h + size changes the sum of squares by
        2 * (count[h + size] - count[h] + 1). A full window leaves the sum, and
        a new one adds to it without leaving a level.
        """
        counts, room = self.counts, self.capacity - size
        change = 2 * (counts[size:] - counts[: room + 1] + 1)
        change[counts[: room + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[size] + 1
        if counts[room]:
            change[room] = 1 - 2 * counts[room]
        level = int(change.argmin())
        window = self.open[level].pop() if level else []
        counts[level] -= level > 0
        window.append(piece)
        if level + size == self.capacity:
            return window
        self.open[level + size].append(window)
        counts[level + size] += 1
        return None

    def rest(self) -> Iterator[tuple]:
        """The pieces of the windows still open, fullest first."""
        for windows in reversed(self.open):
            for window in windows:
                yield from window


def pack_documents(docs: DataFrame, vocabulary: str, sequence_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut and pack all documents into sequences of at most `sequence_tokens` ids.

    `docs` needs doc_id and text; other columns are ignored. Each document is
    its token ids and `end_id`. Documents longer than a sequence first fill
    whole sequences; what remains is placed by the sum-of-squares rule. Windows
    still open when a task ends are poured together, cutting pieces where
    needed, and the last ids go to sequences whose lengths are powers of two,
    so no sequence needs padding.

    Returns one row per piece: its document, first id, place in a sequence, and
    ids as little-endian unsigned 32-bit integers. A null or empty text is the
    end id alone; repeated rows are packed as often as they occur; an empty
    table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        windows = SumOfSquares(sequence_tokens)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                            ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, tokens, ids in pieces:
                rows.append((doc_id, start, tokens, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1

        def full() -> pa.RecordBatch:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)]
            rows.clear()
            return pa.record_batch(columns, schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                whole = len(ids) - len(ids) % sequence_tokens
                for start in range(0, whole, sequence_tokens):
                    close([(doc_id, start, len(ids), ids[start : start + sequence_tokens])])
                if whole < len(ids):
                    piece = (doc_id, whole, len(ids), ids[whole:].copy())
                    if done := windows.place(piece, len(ids) - whole):
                        close(done)
                if len(rows) >= 2000:
                    yield full()
        left = list(windows.rest())
        total = sum(len(piece[3]) for piece in left)
        while total:
            length = room = min(sequence_tokens, 1 << (total.bit_length() - 1))
            pieces = []
            while room:
                doc_id, start, tokens, ids = left.pop()
                pieces.append((doc_id, start, tokens, ids[:room]))
                if len(ids) > room:
                    left.append((doc_id, start + room, tokens, ids[room:]))
                room -= len(pieces[-1][3])
            close(pieces)
            total -= length
        if rows:
            yield full()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
