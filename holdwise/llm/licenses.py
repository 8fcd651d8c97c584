"""Find licence notices in documents.

Two searches over the same words. The first finds fixed phrases word by word.
The second is an exact set-similarity join between the lines of the documents
and known notices: a line matches if it contains at least a given share of a
notice's distinct words, in any order. Words are ordered by how many documents
of the corpus hold them, rarest first. A line that matches must share one of a
notice's first words in this order, so only lines with such a word are joined;
length and position then bound the overlap that is still possible before the
sets themselves are compared. As notices are often wrapped, runs of consecutive
words about as long as a notice are compared with it too, across line breaks.
Only runs around one of the notice's first words can match.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything in ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual notices, with the identifier of the licence they stand for.
NOTICES = [
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

CONTAINMENT = 0.8
PLACES = "array<struct<label:string,word:bigint>>"


def words_of(text: Column) -> Column:
    """Words in lower case. `lower` also changes letters outside ASCII, which no phrase or notice holds."""
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def notice_words(notice: str) -> set[str]:
    return set(re.split(SEPARATORS, notice.lower())) - {""}


def run_length(notice: str, containment: float) -> int:
    """Words in a run compared with a notice; leaves room for words between, such as comment marks."""
    return int(len(re.sub(SEPARATORS, " ", notice).split()) / containment + 1e-9)


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def phrase_places(words: Column, phrase: str, label: str) -> Column:
    """The label with every word number at which a phrase stands."""
    parts = phrase.split()

    def here(word: Column, i: Column) -> Column:
        found = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found &= F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return F.when(found, F.struct(F.lit(label).alias("label"), i.cast("long").alias("word")))

    return F.when(F.array_contains(words, parts[0]), F.array_compact(F.transform(words, here))).otherwise(F.array().cast(PLACES))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Label every document with the licences that it names.

    `docs` needs doc_id and text; other columns are ignored. `notices` are
    (label, text) pairs, a short list that becomes part of the plan.

    Returns per row doc_id, n_words, places (struct of label and word number for
    every phrase found), notices (labels found by the join, sorted) and score
    (the largest share of a notice found in one line or run; 1 where a phrase stands).
    Null and empty texts have no words and no labels. Rows that share a doc_id
    or have none are labelled by their own texts; an empty table gives no rows.
    """
    sets = [(label, notice_words(text), run_length(text, containment)) for label, text in notices]
    vocabulary = sorted(set().union(*(words for _, words, _ in sets)))
    held = docs.select(F.explode(F.array_intersect(strings(vocabulary), words_of(F.col("text")))).alias("word"))
    # One row per word of the notices, whatever the size of the corpus.
    frequency = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))

    index = []
    for label, words, run in sets:
        ranked = [word for word in order if word in words]
        needed = math.ceil(containment * len(ranked) - 1e-9)
        index += [(label, ranked, needed, run, place, word) for place, word in enumerate(ranked[: len(ranked) - needed + 1])]
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("label"), strings(ranked).alias("ranked"), F.lit(needed).alias("needed"), F.lit(run).alias("run"), F.lit(place).alias("place"), F.lit(word).alias("word"))
        for label, ranked, needed, run, place, word in index])))
    first_words = strings(sorted({row[-1] for row in index}))

    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words_of(F.col("text")))
    places = F.concat(*[phrase_places(F.col("words"), phrase, label) for phrase, label in PHRASES.items()])
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line: F.array_intersect(strings(order), words_of(line))),
                     lambda line: F.arrays_overlap(line, first_words))
    # Words around each first word, as far as a run that holds it can reach, if they hold enough of a notice.
    longest = max(run for *_, run in sets)
    firsts = F.array_compact(F.transform("words", lambda word, i: F.when(F.array_contains(first_words, word), i)))
    # Most documents lack the words of every notice, wherever they stand.
    enough = lambda words: reduce(or_, [F.size(F.array_intersect(strings(ranked), words)) >= needed
                                        for ranked, needed in {(tuple(ranked), needed) for _, ranked, needed, *_ in index}])
    around = F.transform(firsts, lambda i: F.struct(
        F.get("words", i).alias("word"), F.least(i, F.lit(longest - 1)).alias("at"),
        F.slice("words", F.greatest(i - longest + 2, F.lit(1)), F.least(i, F.lit(longest - 1)) + longest).alias("near")))
    runs = F.when(enough(F.col("words")), F.filter(around, lambda place: enough(place["near"])))
    # The checkpoint keeps the row numbers as they are.
    scanned = read.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"),
        F.when(F.arrays_overlap("words", first_words), lines).alias("lines"),
        F.when(F.arrays_overlap("words", first_words), runs).alias("runs")).checkpoint()

    shared = F.array_intersect("ranked", "line")
    in_lines = (
        scanned.where(F.size("lines") > 0).select("row", F.explode("lines").alias("line"))
        .select("row", "line", F.posexplode("line").alias("at", "word"))
        .join(F.broadcast(prefixes), "word")
        .where(F.size("line") >= F.col("needed"))
        .where(F.least(F.size("ranked") - F.col("place"), F.size("line") - F.col("at")) >= F.col("needed"))
        .where((F.get(shared, F.lit(0)) == F.col("word")) & (F.size(shared) >= F.col("needed")))
        .select("row", "label", (F.size(shared) / F.size("ranked")).alias("share"))
    )
    starts = F.sequence(F.greatest(F.col("at") - F.col("run") + 1, F.lit(0)), F.col("at"))
    overlaps = F.transform(starts, lambda start: F.size(F.array_intersect("ranked", F.slice("near", start + 1, F.col("run")))))
    in_runs = (
        scanned.where(F.size("runs") > 0).select("row", F.inline("runs"))
        .join(F.broadcast(prefixes), "word")
        .where(F.size(F.array_intersect("ranked", "near")) >= F.col("needed"))
        .withColumn("overlap", F.array_max(overlaps)).where(F.col("overlap") >= F.col("needed"))
        .select("row", "label", (F.col("overlap") / F.size("ranked")).alias("share"))
    )
    found = in_lines.unionByName(in_runs).groupBy("row").agg(F.sort_array(F.collect_set("label")).alias("notices"), F.max("share").alias("share"))
    return scanned.drop("lines", "runs").join(found, "row", "left").select(
        "doc_id", "n_words", "places",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
