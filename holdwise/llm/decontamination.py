"""Find passages of benchmark items in documents.

All windows of the benchmark's normalised questions and answers go into an
Aho-Corasick automaton, which reads each document's normalised text once. A large
benchmark is split over several automata, which read the text one after another.
Hits are mapped back to word numbers and to character offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 10
# The automaton takes about a hundred times this much memory in every Python worker.
MAX_PATTERN_BYTES = 8 << 20
# Text that a task holds while several automata read it in turn.
HELD_BYTES = 128 << 20

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

HITS = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def as_pattern(words: list[bytes]) -> str:
    """Words between single spaces, one character per UTF-8 byte, so that offsets count bytes."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def item_windows(items: list[tuple[object, str | None]], window: int = WINDOW) -> dict[str, tuple[int, tuple[str, ...]]]:
    """Number of words and item ids of every window; a shorter item is one window."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            found.setdefault(as_pattern(part), (len(part), set()))[1].add(str(item_id))
    return {pattern: (size, tuple(ids)) for pattern, (size, ids) in found.items()}


def item_parts(items: Iterable[tuple[object, str | None]], window: int, max_pattern_bytes: int) -> list[tuple[tuple[object, str], ...]]:
    """Split items into parts whose windows take at most `max_pattern_bytes`, or are a single one.

    A long item is cut into pieces that overlap, so that each of its windows lies whole in one.
    """
    parts, part, taken = [], [], 0
    for item_id, text in items:
        words = normal_words(text)
        first, last = 0, max(1, len(words) - window + 1) if words else 0
        while first < last:
            end = first
            while end < last:
                size = sum(map(len, words[end : end + window])) + window + 1
                if taken and taken + size > max_pattern_bytes:
                    break
                taken, end = taken + size, end + 1
            if end > first:
                part.append((item_id, b" ".join(words[first : end + window - 1]).decode()))
            if end < last:
                parts.append(tuple(part))
                part, taken = [], 0
            first = end
    return [*parts, tuple(part)] if part else parts


@lru_cache(maxsize=1)
def automaton(items: tuple[tuple[object, str], ...], window: int) -> ahocorasick.Automaton:
    built = ahocorasick.Automaton()
    for pattern, (size, ids) in item_windows(items, window).items():
        built.add_word(pattern, (len(pattern), size, ids))
    built.make_automaton()
    return built


def held_batches(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Runs of batches of at least so many bytes; the last may have fewer."""
    held, taken = [], 0
    for batch in batches:
        held.append(batch)
        taken += batch.nbytes
        if taken >= least_bytes:
            yield held
            held, taken = [], 0
    if held:
        yield held


def mark_hits(words: list[bytes], built: ahocorasick.Automaton, wanted: np.ndarray | None, ids: set[str]) -> np.ndarray | None:
    """Add the hits of one automaton to the marked words and item ids of a text."""
    hits = list(built.iter(as_pattern(words))) if words else []
    if not hits:
        return wanted
    # A pattern starts at the space before its first word.
    firsts = np.cumsum([0, *(len(word) + 1 for word in words)])
    wanted = np.zeros(len(words), bool) if wanted is None else wanted
    for end, (length, size, found) in hits:
        first = int(np.searchsorted(firsts, end - length + 1))
        wanted[first : first + size] = True
        ids.update(found)
    return wanted


def original_offsets(text: str, wanted: np.ndarray) -> list[dict[str, int]]:
    """Character offsets in the original text of runs of hit words."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.frombuffer(NORMAL, np.uint8)[data] != 32
    edges = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    runs = np.diff(np.concatenate([[0], wanted.view(np.int8), [0]]))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])}
            for a, b in zip(np.flatnonzero(runs == 1), np.flatnonzero(runs == -1))]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            max_pattern_bytes: int = MAX_PATTERN_BYTES) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns
    are ignored. Words are runs of letters and digits, compared without ASCII
    case. A window is `window` consecutive words of an item; an item with fewer
    is one window.

    Returns per row doc_id, n_words, n_hit (words inside any occurrence), items
    (ids of items found, as sorted strings) and spans (start and end characters
    of the passages in the original text). Null and empty texts have no words
    and no hits; repeated rows give repeated results; an empty benchmark gives
    no hits. Each worker holds one automaton at a time, over windows of at most
    `max_pattern_bytes`; a benchmark with more takes one more pass over the text
    for each further part.
    """
    items = ((row["item_id"], row["text"]) for row in benchmark.select("item_id", "text").toLocalIterator())
    shared = docs.sparkSession.sparkContext.broadcast(item_parts(items, window, max_pattern_bytes))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = shared.value
        schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        for held in held_batches(batches, HELD_BYTES if len(parts) > 1 else 0):
            rows = sum(map(len, held))
            n_words, wanted, found = [0] * rows, [None] * rows, [set() for _ in range(rows)]
            for part in parts or [()]:
                if len(parts) > 1:
                    # Frees the automaton before the next one is built.
                    automaton.cache_clear()
                built = automaton(part, window) if part else None
                for i, text in enumerate(text for batch in held for text in batch["text"]):
                    words = normal_words(text.as_py())
                    n_words[i] = len(words)
                    if built:
                        wanted[i] = mark_hits(words, built, wanted[i], found[i])
                built = None
            first = 0
            for batch in held:
                own = slice(first, first + len(batch))
                first += len(batch)
                columns = (n_words[own], [0 if w is None else int(w.sum()) for w in wanted[own]], [sorted(ids) for ids in found[own]],
                           [[] if w is None else original_offsets(text.as_py(), w) for text, w in zip(batch["text"], wanted[own])])
                yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(scan, HITS)
