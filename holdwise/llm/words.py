"""Words of many texts at once, as NumPy arrays over one Arrow text buffer.

A batch of texts is handled in slices of bounded size. Words are found by a
table of separator bytes and coded as 64-bit hashes; hashes of runs of
consecutive words follow from prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class Words(NamedTuple):
    """Words of the texts of one slice; `bounds[i]:bounds[i + 1]` are those of text i."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, UTF-8 bytes, offsets) of parts of about `limit` bytes.

    Null texts come as empty ones. A text longer than the limit is a part of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if not len(texts):
        return
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def split_words(buffer: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find the maximal runs of non-separator bytes; no word crosses from one text to the next."""
    inside = np.zeros(len(buffer) + 2, bool)
    np.logical_not(separators[buffer], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(buffer))]
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    starts = np.flatnonzero(starts)
    return Words(buffer, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


# Powers computed so far, by base.
_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """The powers 0 to `size` - 1 of an odd base, modulo 2**64."""
    if len(_powers.get(base, ())) < size:
        factors = np.full(size + size // 4, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors, out=factors)
    return _powers[base][:size]


def scramble(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all others."""
    for _ in range(2):
        codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash `codes[start:end]` for every pair; equal runs have equal hashes wherever they stand."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.add(codes, np.uint64(1), out=sums[1:])
    sums[1:] *= powers(BASE, len(codes))
    np.cumsum(sums, out=sums)
    return scramble((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(codes) + 1)[starts])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.buffer, words.starts, words.ends)


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of `size` consecutive codes, by its first position."""
    starts = np.arange(max(0, len(codes) - size + 1))
    return span_hashes(codes, starts, starts + size)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
