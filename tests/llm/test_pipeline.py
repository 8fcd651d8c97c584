"""Stages of the corpus pipeline on rows whose doc_id does not tell them apart.

All texts are made up for the tests.
"""

import pytest

from corpus_pipeline import cut_repeated_passages, drop_benchmark_leaks, drop_near_duplicates, reject_poor_quality

SCHEMA = "doc_id long, text string, lang string"


def words(name, count=30):
    return " ".join(f"{name}{i}" for i in range(count))


def texts_by_id(table):
    return sorted(((row["doc_id"], row["text"]) for row in table.collect()), key=str)


@pytest.mark.parametrize("stage", [drop_near_duplicates, cut_repeated_passages])
def test_one_of_two_equal_rows_stays(spark, stage):
    docs = spark.createDataFrame([(1, words("a"), "en"), (1, words("a"), "en"), (2, words("b"), "en")], SCHEMA).repartition(3)
    assert texts_by_id(stage(spark, docs, "")) == [(1, words("a")), (2, words("b"))]


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    rows = [(1, words("a"), "en"), (2, words("b"), "en"), (2, f"{words('a')} {words('c')}", "en")]
    result = cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert texts_by_id(result) == [(1, words("a")), (2, words("b")), (2, words("c"))]


def test_other_columns_pass_through_whatever_their_names(spark, scratch):
    spark.createDataFrame([(1, words("q"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    schema = "doc_id long, text string, lang string, rest string, row_key long, row string, kept boolean, class_id long, `a.b` int"
    rows = [(1, words("a"), "en", "r", 7, "s", False, 9, 3), (2, f"{words('a')} {words('b')}", None, None, None, None, None, None, None)]
    for extra in ([], [(2, words("c"), "en", "t", 8, "u", True, 9, 4)]):
        docs = spark.createDataFrame(rows + extra, schema)
        for stage in (reject_poor_quality, drop_near_duplicates, cut_repeated_passages, drop_benchmark_leaks):
            docs = stage(spark, docs, scratch)
            assert docs.columns == ["doc_id", "text", "lang", "rest", "row_key", "row", "kept", "class_id", "a.b"]
        assert sorted(map(tuple, docs.collect()), key=str) == sorted([rows[0], (2, words("b"), *rows[1][2:]), *extra], key=str)


def test_rows_without_an_id_are_judged_by_their_texts(spark, scratch):
    spark.createDataFrame([(1, words("q"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, words("a"), "en"), (None, "short", "en"), (None, words("q"), "en"), (3, words("b"), "en")], SCHEMA)
    for stage in (reject_poor_quality, drop_near_duplicates, cut_repeated_passages, drop_benchmark_leaks):
        docs = stage(spark, docs, scratch)
    assert texts_by_id(docs) == [(3, words("b")), (None, words("a"))]
