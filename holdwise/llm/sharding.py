"""Spread documents over shards of equal size, keeping linked documents together.

Balanced label propagation: large groups first take as few shards as possible.
The others start in a row over the room left, so that only those at the end of a
shard are split. In each round every document looks up how many of its group are
in each shard and asks to move to the shard that holds most of them; a shard
admits as many as it has room for. Rounds end when they bring no more links
together. Documents without links then fill the shards up to equal counts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BUCKET_ROWS = 20_000


def numbered(rows: DataFrame, key: Column, name: str, total: int, by: tuple[str, ...] = ("doc_id", "text_crc32")) -> DataFrame:
    """Number the rows of every key from 0 without gaps.

    Rows are numbered within buckets of bounded size; the counts of the buckets
    before give each bucket its first number. Rows with equal values in `by` get
    numbers in a row. `rows` is read twice.
    """
    buckets = rows.withColumns({"_key": key, "_bucket": F.pmod(F.xxhash64(*by), F.lit(1 + total // BUCKET_ROWS))})
    before = W.partitionBy("_key").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    first = buckets.groupBy("_key", "_bucket").count().select("_key", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(W.partitionBy("_key", "_bucket").orderBy(*dict.fromkeys([*by, "doc_id", "text_crc32"]))) - 1
    return buckets.withColumn("_place", inside).join(first, ["_key", "_bucket"]).withColumn(name, F.col("_first") + F.col("_place")).drop("_key", "_bucket", "_first", "_place")


def by_shard(values: list[int], shard: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), shard)


def counts(rows: DataFrame, shards: int) -> list[int]:
    found = {row["shard"]: row["count"] for row in rows.groupBy("shard").count().collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def fill_shards(size: int, room: list[int]) -> list[tuple[int, int]]:
    """Shards for a group, with the row number at which each ends; takes its rows out of `room`.

    The emptiest shards are filled whole, and the rest goes where it fits best.
    """
    taken, done = [], 0
    while done < size:
        fitting = [shard for shard, free in enumerate(room) if free >= size - done]
        shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
        rows = min(room[shard], size - done)
        room[shard] -= rows
        done += rows
        taken.append((shard, done))
    return taken


def links_kept(state: DataFrame) -> int:
    """Grows with the number of linked pairs that share a shard."""
    return state.groupBy("group", "shard").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0


def propagate(state: DataFrame, capacity: list[int], total: int) -> DataFrame:
    """One round of moves to the shards that hold most of each group."""
    room = [most - now for most, now in zip(capacity, counts(state, len(capacity)))]
    # Equal counts are decided by a hash, the same for the whole group and another one for each group.
    vote = F.struct("count", F.xxhash64("group", "shard").alias("tie"), "shard")
    votes = state.groupBy("group", "shard").count().groupBy("group").agg(F.collect_list(vote).alias("votes"))
    asked = state.join(votes, "group").withColumn("target", F.array_max(F.filter(
        "votes", lambda vote: (vote["shard"] == F.col("shard")) | (by_shard(room, vote["shard"]) > 0)))["shard"]).drop("votes").checkpoint()
    movers = numbered(asked.where("target != shard"), F.col("target"), "number", total)
    moved = movers.withColumn("shard", F.when(F.col("number") < by_shard(room, F.col("target")), F.col("target")).otherwise(F.col("shard")))
    return asked.where("target = shard").drop("target").unionByName(moved.drop("target", "number")).checkpoint()


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every document to a shard; row counts differ by one at most.

    `docs` needs doc_id and text; other columns are ignored. Documents with
    equal texts are linked. A group larger than a shard fills several.

    Returns per row doc_id, size (UTF-8 bytes of the text and one more),
    text_crc32, shard, slot (number within the shard, from 0 without gaps) and
    linked. A null text counts as an empty one. Repeated rows are assigned one by
    one, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("group")).checkpoint()
    total = rows.count()
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    groups = rows.groupBy("group").count().where("count > 1").checkpoint()
    # Few enough for the driver: at most eight per shard, or one per bucket.
    least = min(total // shards // 8, BUCKET_ROWS)
    large = sorted(((row["count"], row["group"]) for row in groups.where(F.col("count") > max(least, 1)).collect()), reverse=True)
    room = list(capacity)
    places = docs.sparkSession.createDataFrame(
        [(group, fill_shards(size, room)) for size, group in large], "group long, places array<struct<shard:int,end:long>>")
    placed = numbered(rows.join(F.broadcast(places), "group"), F.col("group"), "number", total).withColumn(
        "shard", F.get(F.filter("places", lambda place: place["end"] > F.col("number")), F.lit(0))["shard"]).drop("places", "number")

    small = rows.join(groups.join(F.broadcast(places), "group", "left_anti"), "group", "left_semi").checkpoint()
    n_small, free = small.count(), sum(room)
    ends = F.array(*[F.lit(end * n_small // max(free, 1)) for end in accumulate(room)])
    state = numbered(small, F.lit(0), "number", total, by=("group",)).withColumn(
        "shard", F.size(F.filter(ends, lambda end: end <= F.col("number")))).drop("number").checkpoint()
    kept = links_kept(state)
    while (now := links_kept(moved := propagate(state, room, total))) > kept:
        state, kept = moved, now

    state = state.unionByName(placed).checkpoint()
    room = [most - now for most, now in zip(capacity, counts(state, shards))]
    others = numbered(rows.join(groups, "group", "left_anti"), F.lit(0), "number", total)
    filled = F.array(*map(F.lit, accumulate(room)))
    others = others.withColumn("shard", F.size(F.filter(filled, lambda end: end <= F.col("number")))).drop("number")
    placed = state.withColumn("linked", F.lit(True)).unionByName(others.withColumn("linked", F.lit(False))).checkpoint()
    return numbered(placed, F.col("shard"), "slot", total).select("doc_id", "size", "text_crc32", "shard", "slot", "linked")
