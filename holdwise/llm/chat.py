"""Format conversations as training text that can be read back exactly.

A turn stands between an opening and a closing mark. A text may itself hold such
marks, so every conversation is rendered, parsed again and compared with its
source; if they differ, it is rendered once more with a backslash inside each
mark that its texts hold. The parser always takes one backslash away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening and closing marks by role; other roles are named in their mark.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE=", "[/ROLE]")

# What follows the first bracket of every mark.
TAILS = r"(<SYS>>|</SYS>>|/?INST\]|/?s>|ROLE=|/ROLE\])"
TURN = r"(?s)(<<SYS>>|\[INST\]|<s>|\[ROLE=[^\]]*\])(.*?)(?:<</SYS>>|\[/INST\]|</s>|\[/ROLE\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + TAILS, "$1$2$3")


def mark(role: Column, side: int) -> Column:
    named = F.concat(F.lit(OTHER[0]), F.url_encode(role), F.lit("]")) if side == 0 else F.lit(OTHER[1])
    for known, marks in MARKS.items():
        named = F.when(role == known, marks[side]).otherwise(named)
    return named


def render(turns: Column, body: object) -> Column:
    """Segments of text in order, each with whether a model should learn to write it."""
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(mark(t["role"], 0), F.lit(False)),
        segment(body(t["text"]), t["role"] == "assistant"),
        segment(mark(t["role"], 1), F.lit(False)))))


def join_segments(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """Roles and texts of the turns in a formatted conversation."""
    def role(opening: Column) -> Column:
        found = F.url_decode(F.regexp_extract(opening, r"^\[ROLE=([^\]]*)\]$", 1))
        for known, marks in MARKS.items():
            found = F.when(opening == marks[0], known).otherwise(found)
        return found

    return F.zip_with(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)), F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)),
                      lambda opening, text: F.struct(role(opening).alias("role"), unescape(text).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    `turns` needs conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by number, then role and text; a null number comes first, and a
    null role or text is empty. Repeated rows are repeated turns. A conversation
    is one text and so has to fit into one row.

    Returns conv_id, formatted, segments (its parts in order, with `loss` set
    on what the assistant says), turns (as parsed from `formatted`), escaped
    (whether marks in its texts had to be escaped) and identical (whether the
    parsed turns equal the source).
    """
    source = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("source"))
    source = source.select("conv_id", F.transform("source", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"))
    plain = source.withColumn("plain", render(F.col("source"), lambda text: text))
    tried = plain.withColumn("escaped", parse(join_segments(F.col("plain"))) != F.col("source"))
    chosen = tried.select("conv_id", "source", "escaped", F.when(F.col("escaped"), render(F.col("source"), escape)).otherwise(F.col("plain")).alias("segments"))
    parsed = chosen.withColumn("formatted", join_segments(F.col("segments"))).withColumn("turns", parse(F.col("formatted")))
    return parsed.select("conv_id", "formatted", "segments", "turns", "escaped", (F.col("turns") == F.col("source")).alias("identical"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their text and loss mask."""
    made = format_conversations(turns)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return made.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "escaped", "identical")
