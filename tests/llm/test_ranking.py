"""Ranked search, resampling and vector links against brute force on small rows built here.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from holdwise.llm.ranked_search import rank_documents
from holdwise.llm.resampling import resample
from holdwise.llm.vector_duplicates import link_vectors

# Extra columns have names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, length int, place string, score double, `rank` int"
ITEMS = "item_id long, text string, terms int"
VECTORS = "vec_id long, embedding array<float>, label int, id int, code string, links int"


def words(text):
    lowered = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    return re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def texts(seed, rows, longest=70):
    pick = random.Random(seed)
    known = [f"W{i}" for i in range(150)] + ["the", "The", "de"] * 40 + ["é,x", "中文", "a-b", "İ", "\x1c", "_"]
    return [" ".join(pick.choices(known, k=pick.randint(0, longest))) for _ in range(rows)]


@pytest.fixture(scope="module")
def rows():
    made = texts(1, 300)
    made += [made[0]] * 30 + [None, "", " \n", "the", "w1 " * 3000, " ".join(texts(2, 300))]
    return [*((i * 2, text) for i, text in enumerate(made)), (4, made[2]), (None, made[3]), (None, "w5 w6 w7 " * 9)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", 0.5, 7) for row in rows], DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def items():
    return [*enumerate(texts(3, 12, 100)), (50, "the the the"), (51, None), (52, ""), (53, "w1 unseen"), (54, " ".join(f"w{i}" for i in range(150))),
            (55, "w3 w4"), (55, "w4 w5"), (55, "w4 w5"), (None, "w9")]


@pytest.fixture(scope="module")
def queries(spark, items):
    return spark.createDataFrame([(*item, 1) for item in items], ITEMS)


def ranked(rows, items, best):
    held = [(doc_id, Counter(words(text))) for doc_id, text in rows]
    documents, total = sum(1 for _, terms in held if terms), sum(terms.total() for _, terms in held)
    holding = Counter(term for _, terms in held for term in terms)
    queries = {}
    for item_id, text in dict.fromkeys(items):
        queries.setdefault(item_id, Counter()).update(words(text))
    found = []
    for item_id, terms in queries.items():
        scores = []
        for doc_id, own in held:
            spread = 75 + 25 * own.total() * documents // total
            score = sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 12 * spread))
                        for term, n in terms.items() if term in own)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        found += [(item_id, i + 1, None if missing else doc_id, -score) for i, (score, missing, doc_id) in enumerate(sorted(scores)[:best])]
    return found


def by_repr(found):
    return sorted((tuple(row) for row in found), key=repr)


@pytest.mark.parametrize("best, part_bytes", [(20, 1 << 20), (3, 200)])
def test_search_equals_scoring_all_documents(docs, queries, rows, items, best, part_bytes):
    found = rank_documents(docs, queries, best, part_bytes)
    assert by_repr(found.collect()) == by_repr(ranked(rows, items, best))


def test_search_of_many_batches_keeps_the_best_of_all(spark, docs, queries, rows, items):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = rank_documents(docs.coalesce(1), queries, 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert by_repr(found) == by_repr(ranked(rows, items, 5))


def test_search_of_empty_tables(docs, queries):
    assert rank_documents(docs.limit(0), queries).isEmpty()
    assert rank_documents(docs, queries.limit(0)).isEmpty()


def buckets(text):
    own = words(text)
    return [crc32(b" ".join(own[i : i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(own) - n + 1)]


def resampled(rows, target, percent):
    corpus, wanted = (Counter(b for text in part for b in buckets(text)) for part in ([t for _, t in rows], target))
    ratio = (corpus.total() + 10_000) / (wanted.total() + 10_000)
    gains = [math.floor(1000 * math.log((wanted[b] + 1) / (corpus[b] + 1) * ratio)) for b in range(10_000)]
    found = []
    for doc_id, text in rows:
        noise = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets(text))
        found.append([doc_id, len(words(text)), len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))])
    order = sorted((row for row in found if row[1] >= 20), key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for i, row in enumerate(order):
        row.append(i + 1 if i < percent * len(order) // 100 else None)
    return [tuple(row + [None] * (6 - len(row))) for row in found]


@pytest.mark.parametrize("percent", [5, 100])
def test_resampling_equals_plain_python(docs, queries, rows, items, percent):
    found = resample(docs, queries, percent)
    assert by_repr(found.collect()) == by_repr(resampled(rows, [text for _, text in items], percent))


def test_resampling_prefers_documents_like_the_target(spark):
    rows = [(i, " ".join(f"{'ab'[i % 2]}{(i * k) % 50}" for k in range(40))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = resample(docs, docs.where("doc_id % 2 = 1").limit(50), 25).where("`rank` IS NOT NULL").collect()
    assert len(drawn) == 100
    assert all(row["doc_id"] % 2 for row in drawn)


def test_resampling_of_empty_tables(docs, queries, rows):
    assert resample(docs.limit(0), queries).isEmpty()
    assert by_repr(resample(docs, queries.limit(0)).collect()) == by_repr(resampled(rows, [], 5))


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, chains of near copies, a dense group, exact and scaled copies, and unusable ones."""
    draw = np.random.default_rng(3)
    found = [row.astype(np.float32).tolist() for row in draw.normal(size=(300, 24))]
    chain = draw.normal(size=24)
    for _ in range(40):
        found.append(chain.astype(np.float32).tolist())
        chain = chain + draw.normal(size=24) * 0.15
    middle = draw.normal(size=24)
    found += [(middle + draw.normal(size=24) * 0.1).astype(np.float32).tolist() for _ in range(120)]
    found += [found[0]] * 25 + [[x * 3 for x in found[1]], [x * 1e-30 for x in found[1]], [-x for x in found[1]]]
    rows = [(1000 - i, vector, i % 2 if i < 200 else 1) for i, vector in enumerate(found)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0], [2.0], [1.0, 2.0], [1.0, 2.1]]
    rows += [(2000 + i, vector, 1) for i, vector in enumerate(odd)]
    return [*rows, (3000, found[5], None), (3001, found[5], None), (990, found[10], 0), (None, found[12], 0), (None, found[250], 1), (None, None, None)]


def linked(vectors, similarity):
    def usable(vector):
        return bool(vector) and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    units = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if label is not None and usable(v) else None for _, v, label in vectors]
    near = [{j for j, other in enumerate(units) if j != i and unit is not None and other is not None and len(unit) == len(other)
             and vectors[i][2] == vectors[j][2] and unit @ other >= similarity} for i, unit in enumerate(units)]
    found, least = [], {}
    for i in range(len(vectors)):
        if i not in least:
            group, new = {i}, [i]
            while new:
                new = [j for k in new for j in near[k] if j not in group and not group.add(j)]
            ids = [vectors[j][0] for j in group if vectors[j][0] is not None]
            least |= dict.fromkeys(group, min(ids, default=None))
        vec_id = vectors[i][0]
        found.append((vec_id, len(near[i]), least[i], least[i] is None or vec_id == least[i]))
    return found


@pytest.mark.parametrize("options", [{}, {"cell_rows": 10}, {"cell_rows": 40, "blocks": 8}, {"similarity": 0.9, "cell_rows": 25}])
def test_links_equal_comparing_all_vectors(spark, vectors, options):
    table = spark.createDataFrame([(*row, 1, "x", 0) for row in vectors], VECTORS).repartition(5)
    expected = linked(vectors, options.get("similarity", 0.98))
    assert max(row[1] for row in expected) > 100
    assert by_repr(link_vectors(table, **options).collect()) == by_repr(expected)


def test_links_of_an_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], VECTORS)).isEmpty()
