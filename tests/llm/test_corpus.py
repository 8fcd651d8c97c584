"""Corpus operators against brute force on small rows built here.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdwise.llm.chat import format_conversations
from holdwise.llm.decontamination import find_benchmark_passages
from holdwise.llm.licenses import NOTICES, find_licenses, notice_words
from holdwise.llm.near_duplicates import candidate_groups, join_similar, least_matches, promising, spanning_pairs
from holdwise.llm.packing import default_vocabulary, load_encoder, pack_documents
from holdwise.llm.quality_classifier import score_quality, train_quality
from holdwise.llm.quality_rules import judge_quality
from holdwise.llm.sharding import balanced_shards
from holdwise.llm.substrings import remove_repeats
from holdwise.llm.toxicity import grade_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, n_words int, shard string"


def some_texts(seed=3, rows=60):
    """Random texts that share passages, with copies, nulls, blanks, long texts and odd characters."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "é", "中文", "İ", " x"]
    passages = [" ".join(pick.choices(words, k=30)) for _ in range(4)]
    texts = []
    for _ in range(rows):
        parts = [" ".join(pick.choices(words, k=pick.randint(0, 60))), pick.choice(passages + [""]), "\n\t ", " ".join(pick.choices(words, k=5))]
        texts.append(" ".join(parts))
    return [*texts, texts[0], texts[0], None, "", " \n ", "one", "ha " * 200, " ".join(pick.choices(words, k=20_000))]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, text, "en", 1, "x") for i, text in enumerate(some_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs, default_vocabulary(), sequence_tokens=256).collect()
    found, sequences = {}, {}
    for piece in pieces:
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        found.setdefault(piece["doc_id"], []).append((piece["start"], ids))
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], len(ids)))
    for doc_id, text, *_ in rows:
        parts = sorted(found[doc_id])
        assert sum((ids for _, ids in parts), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [start for start, _ in parts] == np.cumsum([0, *(len(ids) for _, ids in parts)])[:-1].tolist()
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_repeats_equal_brute_force(docs, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        words = split(text)
        removed = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                removed[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (" ".join(w for w, r in zip(words, removed) if not r), len(words), sum(removed))
    # Small blocks and groups, so that repeats cross them.
    result = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(docs, block_bytes=3000, group_bytes=9000).collect()}
    assert result == expected


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    base = [f"b{i}" for i in range(120)]
    texts = [None, "", "one two", "one two", "one  two"]
    for _ in range(60):
        words = list(base)
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(120)] = f"x{pick.randrange(9)}"
        texts.append(" ".join(words))
    texts += [" ".join(pick.choices(base, k=80)) for _ in range(20)]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := split(t)) else None for t in texts]
    first = {s: i for i, s in reversed(list(enumerate(sets))) if s}
    links = {i: [j for t, j in first.items() if t != s and 5 * len(s & t) >= 4 * len(s | t)] for s, i in first.items()}
    group = list(range(len(texts)))
    for _ in texts:
        for i, s in enumerate(sets):
            if s:
                group[i] = min([group[i], group[first[s]], *(group[j] for j in links[first[s]])])
    expected = {i: (group[i], len(links[first[s]]) if s else 0) for i, s in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Small blocks, so that the large group is compared in parts.
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in join_similar(docs, block_rows=20).collect()} == expected


def test_shared_boilerplate_forms_no_groups(spark, monkeypatch):
    """Texts of which half is the same have a similarity near a third, and many share a band."""
    from holdwise.llm import near_duplicates

    seen = []
    monkeypatch.setattr(near_duplicates, "candidate_groups", lambda *args: seen.append(candidate_groups(*args, band_rows=100)) or seen[-1])
    notice = " ".join(f"n{i}" for i in range(60))
    rows = [(i, f"{notice} " + " ".join(f"t{i}x{j}" for j in range(55))) for i in range(1500)]
    # Two texts that differ from an earlier one in their last word.
    rows += [(2000, f"{rows[7][1]} end"), (2001, f"{rows[7][1]} stop")]
    result = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert result == {i: (i, 0) for i, _ in rows} | {i: (7, 2) for i in (7, 2000, 2001)}
    assert sorted(r["id"] for r in seen[0].collect()) == [7, 2000, 2001]


def test_spanning_pairs_connect_what_all_pairs_connect():
    pick = np.random.default_rng(4)
    for _ in range(20):
        bands = np.sort(pick.integers(-3, 3, 40))
        # Chains in which each text keeps most values of some text before it.
        minhash = pick.integers(0, 256, (96, 40)).astype(np.uint8)
        for i in range(1, 40):
            same = pick.random(96) < pick.choice([0.3, 0.75])
            minhash[same, i] = minhash[same, pick.integers(max(0, i - 5), i)]

        def groups(pairs):
            group = list(range(40))
            for a, b in pairs:
                group = [group[a] if g == group[b] else g for g in group]
            return {frozenset(i for i in range(40) if group[i] == g) for g in group}

        left, right = np.triu_indices(40, 1)
        going = promising(minhash, left, right, 0.8)
        every = [(a, b) for a, b in zip(left[going], right[going]) if bands[a] == bands[b]]
        found = [pair for a, b in spanning_pairs(bands, minhash, 0.8) for pair in zip(a, b)]
        assert groups(found) == groups(every) and len(found) == 40 - len(groups(every))


def test_pruning_bound_rises_with_evidence():
    bounds = [least_matches(n, 0.8) for n in (16, 32, 96)]
    assert bounds == sorted(bounds) and 0 < bounds[0] and bounds[-1] < 0.8 * 96


def test_leaks_and_offsets(spark):
    item = " ".join(f"q{i}" for i in range(14))
    texts = {1: f"É start! {item.upper().replace(' ', ', ')}. End", 2: " ".join(item.split()[:9]), 3: None, 4: "so it is: Short one?", 5: "shortone"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (10, item), (8, "short ONE"), (9, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in find_benchmark_passages(docs, benchmark).collect()}
    assert {i: (r["n_hit"], r["items"]) for i, r in found.items()} == {1: (14, ["10", "7"]), 2: (0, []), 3: (0, []), 4: (2, ["8"]), 5: (0, [])}
    span = found[4]["spans"][0]
    assert texts[4][span["start"] : span["end"]] == "Short one"
    span = found[1]["spans"][0]
    assert texts[1][span["start"] : span["end"]].startswith("Q0, Q1") and texts[1][span["start"] : span["end"]].endswith("Q13")
    # So small that even the windows of one item are split over several automata.
    parts = find_benchmark_passages(docs, benchmark, max_pattern_bytes=100)
    assert {r["doc_id"]: r for r in parts.collect()} == found


def test_quality_counts_equal_brute_force(docs, rows):
    found = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for doc_id, text, *_ in rows:
        words = split(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_license_join_equals_brute_force(spark):
    notices = [text for _, text in NOTICES]
    texts = [*notices, notices[0].upper() + " extra", " ".join(notices[3].split()[::-1]), notices[2].rsplit(" ", 4)[0], "mit\nlicense", "MIT-License", "mİt license", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())
    for row in find_licenses(docs).collect():
        text = texts[row["doc_id"]] or ""
        expected = {label for label, n in NOTICES for line in text.split("\n") if len(notice_words(n) & set(words(line))) >= 0.8 * len(notice_words(n))}
        assert set(row["notices"]) == expected
        assert row["n_words"] == len(words(text))
        assert [p["word"] for p in row["places"] if p["label"] == "mit"] == [i for i in range(len(words(text))) if words(text)[i : i + 2] == ["mit", "license"]]


def test_rows_that_share_an_id_have_their_own_licences(spark):
    rows = [(None, "plain text"), (None, NOTICES[2][1]), (4, NOTICES[5][1]), (4, "more plain text"), (4, None)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["notices"], r["score"]) for r in found) == [
        ("4", 0, [], 0), ("4", 3, [], 0), ("4", 14, ["bsd"], 1), ("None", 2, [], 0), ("None", 8, ["apache-2.0"], 1)]


def test_notices_are_found_across_line_breaks(spark):
    filler = " ".join(f"w{i}" for i in range(60))
    texts, expected = [], []
    for label, notice in NOTICES:
        parts = notice.split()
        half = len(parts) // 2
        texts.append(f"{filler}\n# {' '.join(parts[:half])}\n# {' '.join(parts[half:])}\n{filler}")
        expected.append(label)
    # The same words far apart are no notice.
    texts.append(f"\n{filler}\n".join(NOTICES[5][1].split(", ")))
    found = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(label in found[i]["notices"] and found[i]["score"] == 1 for i, label in enumerate(expected))
    assert found[len(expected)]["notices"] == []


def test_shards_are_even_and_keep_copies_together(spark):
    # One text makes up a third of all rows and fits in no single shard.
    rows = [(i, "hot" if i % 3 == 0 else f"pair {i // 6}" if i % 3 == 1 else None if i == 5 else f"single {i}") for i in range(1000)]
    result = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    shards, hot = {}, set()
    for row in result:
        shards.setdefault(row["shard"], []).append(row["slot"])
        if row["doc_id"] % 3 == 0:
            hot.add(row["shard"])
    assert len(result) == 1000 and set(shards) == set(range(16))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert {len(slots) for slots in shards.values()} == {62, 63}
    assert len(hot) == 6
    pairs = {}
    for row in result:
        if row["doc_id"] % 3 == 1:
            pairs.setdefault(row["doc_id"] // 6, set()).add(row["shard"])
    assert all(len(found) == 1 for found in pairs.values())


def test_pairs_stay_together_without_spare_rows(spark):
    shards = {}
    for row in balanced_shards(spark.createDataFrame([(i, f"pair {i // 2}") for i in range(1000)], "doc_id long, text string")).collect():
        shards.setdefault(row["doc_id"] // 2, set()).add(row["shard"])
    # Shards of odd size cannot hold whole pairs only.
    assert sum(len(found) > 1 for found in shards.values()) < 16


def test_chat_round_trip(spark):
    marks = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE=x]", "[\\INST]", "<\\\\s>", "<", "[", "\\", "plain", "\n", "$1"]
    pick = random.Random(1)
    rows = [(conv, turn, pick.choice(["user", "assistant", "system", "tool ]é", None]), "".join(pick.choices(marks, k=6)) if turn else None)
            for conv in range(60) for turn in range(4)]
    for row in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        assert row["identical"]
        assert [(t["role"], t["text"]) for t in row["turns"]] == [(role or "", text or "") for conv, _, role, text in rows if conv == row["conv_id"]]
        assert "".join(s["text"] for s in row["segments"]) == row["formatted"]


def test_classifiers_on_held_out_rows(spark):
    """Junk has marks after every word; abuse is one made-up word among many."""
    pick = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        junk, toxic = i % 4 == 0, i % 5 == 0
        words = [f"v{pick.randrange(3000)}" for _ in range(40)] + [f"zork{pick.randrange(3)}" for _ in range(3) if toxic]
        rows.append((i, " ".join(w + "###" * junk for w in words)))
        labels.append((i, int(not junk), int(toxic)))
    docs, known = spark.createDataFrame([*rows, (9999, None)], "doc_id long, text string"), spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, train_quality(docs, known)).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, q, _ in labels[400:]]) > 0.95 and 0 <= scores[9999] <= 1
    severity = {r["doc_id"]: r["severity"] for r in grade_toxicity(docs, train_toxicity(docs, known)).collect()}
    worst = sorted((i for i, _, _ in labels[400:]), key=severity.get)[-40:]
    assert np.mean([i % 5 == 0 for i in worst]) > 0.9


@pytest.mark.parametrize("operator", [
    lambda d: pack_documents(d, default_vocabulary()), remove_repeats, balanced_shards, judge_quality, find_licenses, join_similar,
    lambda d: find_benchmark_passages(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_table(empty, operator):
    assert operator(empty).collect() == []


@pytest.mark.parametrize("text", [
    " " * 2_000_000 + "a", "b" + "\n" * 2_000_000 + "a", "a" + " \t　" * 500, " " * 1000 + "\nq", "\x1c" * 1500 + "a", "a<|endoftext|> b" + " " * 1001 + "'s"], ids=["spaces", "lines", "mixed", "line after spaces", "control characters", "special name"])
def test_long_white_space_and_special_names_have_the_usual_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    assert load_encoder(default_vocabulary())(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_classifiers_without_labels(spark, docs, empty, rows):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(0, None, None)], none.schema)
    for source, labels in ((docs, none), (docs, some), (empty, some)):
        assert {row["score"] for row in score_quality(docs, train_quality(source, labels)).collect()} == {0.5}
        found = grade_toxicity(docs, train_toxicity(source, labels)).collect()
        assert len(found) == len(rows) and not any(row["toxic"] or row["grade"] for row in found)
    assert score_quality(empty, train_quality(empty, none)).isEmpty()
    assert grade_toxicity(empty, train_toxicity(empty, none)).isEmpty()
