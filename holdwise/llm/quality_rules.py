"""Reject documents whose characters, words and repeats do not look like prose.

A document fails on plain counts (too few words, too much repeated text) or
when its histograms of character classes and common words lie far from those of
its language, by Jensen-Shannon distance. The language references are sums over
the whole corpus. Short documents have noisy histograms and are only held
against a reference once they have enough words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"

# The most frequent words of each language, as they stand within a sentence.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "ein", "eine"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por"],
}

# Upper-case letters, digits, sentence marks, other marks, control characters.
CHARACTER_CLASSES = [r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'()\-]", r"[\p{P}\p{S}&&[^.,;:!?'()\-]]"]

MIN_WORDS = 10
REPEATED_PERCENT = 20
HISTOGRAM_WORDS = 30
MAX_DISTANCE = 0.4


def split_words(text: Column) -> Column:
    """Words between ASCII white space; none for a text without any."""
    for other in SPACE[1:]:
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(windows: Column, size: int = 5) -> Column:
    """Number of words covered by windows whose hash occurs twice or more in `windows`."""
    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

    def starts(pairs: Column) -> Column:
        same = lambda pair, j: pair["hash"] == F.get(pairs, j)["hash"]
        return F.sort_array(F.transform(
            F.filter(pairs, lambda p, i: F.coalesce(same(p, i - 1), F.lit(False)) | F.coalesce(same(p, i + 1), F.lit(False))),
            lambda p: p["at"]))

    # Bind each array once: a lambda over a one-element array evaluates it a single time.
    found = F.transform(F.array(ordered), starts)
    covered = lambda at: F.aggregate(
        F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size)))), F.lit(0), lambda a, b: a + b)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.get(F.transform(found, covered), F.lit(0))).otherwise(0).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts and histograms of each document."""
    text = F.coalesce("text", F.lit(""))
    hashes_of = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*[F.xxhash64(F.lit(w)) for w in words]))])
    words = docs.select("doc_id", F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("").alias("lang"), text.alias("text"), split_words(text).alias("words"))
    hashed = words.withColumns({
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        "lines": F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0),
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        # Most characters are in lower case and in no class that is counted.
        "marks": F.regexp_replace("text", r"[\p{Ll}\s]+", ""),
    })
    part = lambda i, k: F.get(F.col("hashes"), i + k)
    windowed = hashed.withColumn("windows", F.when(F.col("n_words") >= 5, F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 4, F.lit(0))), lambda h, i: F.xxhash64(h, *[part(i, k) for k in range(1, 5)])))
        .otherwise(F.array().cast("array<bigint>")))
    classes = [F.regexp_count("marks", F.lit(c)) for c in CHARACTER_CLASSES]
    common = F.transform(F.coalesce(hashes_of[F.col("lang")], F.array().cast("array<bigint>")),
                         lambda c: F.size("hashes") - F.size(F.array_remove(F.col("hashes"), c)))
    return windowed.select(
        "doc_id", "lang", "n_words", "word_chars",
        F.regexp_count("marks", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).alias("n_repeat_words"),
        F.array(*classes).alias("classes"), common.alias("common"),
    )


def shares(counts: Column, total: Column) -> Column:
    """Counts as shares of a total, with what they leave as the last share."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts.cast("array<double>"), F.array(rest.cast("double"))), lambda x: x / F.greatest(total, F.lit(1)))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 (equal) to 1 (nothing in common)."""
    gain = lambda x, mean: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: (gain(x, (x + y) / 2) + gain(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judge_quality(docs: DataFrame, histogram_words: int = HISTOGRAM_WORDS, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Measure every document and decide whether to keep it.

    `docs` needs doc_id, text and lang; other columns are ignored. A document of
    at least `histogram_words` words is rejected if its two distances from its
    language sum up to more than `max_distance`. Documents in
    languages without a list of common words are compared with each other by
    character classes alone.

    Returns per row doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (words in five-word windows that the text holds twice or
    more), class_distance, common_distance, base_failed and kept. Null and empty
    texts have no words and fail. Repeated rows get equal results, and an empty
    table gives no rows.
    """
    measured = measure(docs).checkpoint()
    counted = measured.withColumns({
        "class_shares": shares(F.col("classes"), F.col("word_chars")), "common_shares": shares(F.col("common"), F.col("n_words"))})
    # One row per known language: sums of every share, weighted by words.
    weighed = lambda name, size: F.array(*[F.sum(F.get(name, F.lit(i)) * F.col("n_words")) / F.greatest(F.sum("n_words"), F.lit(1)) for i in range(size)])
    references = counted.groupBy("lang").agg(
        weighed("class_shares", len(CHARACTER_CLASSES) + 1).alias("class_reference"),
        weighed("common_shares", 13).alias("common_reference"))
    compared = counted.join(F.broadcast(references), "lang").withColumns({
        "class_distance": divergence(F.col("class_shares"), F.col("class_reference")),
        "common_distance": divergence(F.col("common_shares"), F.filter("common_reference", lambda x: x.isNotNull())),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")),
    })
    unlike = F.col("class_distance") + F.col("common_distance") > max_distance
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "common_distance", "base_failed",
        (~F.col("base_failed") & ~((F.col("n_words") >= histogram_words) & unlike)).alias("kept"))
