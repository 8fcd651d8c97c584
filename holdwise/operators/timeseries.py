"""Calendar and dense daily series.

A dense series is one row per key per calendar day, carrying the last known
observation (a backward as-of join of the calendar to the observations).

Days are laid out last. A key's series only changes on the days of its
observations, so one window over those fills and accumulates, and gives one row
per stretch of days between two of them. Stretches are laid out over their days
as rows leave the task: no shuffle, sort or window ever holds a row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.functions.columns import date_key

# Largest side that is sent whole to every executor.
BROADCAST_BYTES = 256 * 1024 * 1024


def calendar_bounds(dates: DataFrame, floor: dt.date, as_of: dt.date):
    """(start, end) of the calendar: from the later of ``floor`` and the
    earliest non-null date in ``dates`` (one column, ``date``) through
    ``as_of``. ``None`` when there is no day. One small aggregate; dates after
    ``as_of`` never extend the calendar."""
    first = dates.agg(F.min("date").alias("m")).first()["m"]
    if first is None:
        return None
    start = max(floor, first)
    if start > as_of:
        return None
    return start, as_of


def day_count(bounds) -> int:
    return 0 if bounds is None else (bounds[1] - bounds[0]).days + 1


def dim_date(spark: SparkSession, bounds) -> DataFrame:
    """Calendar dimension: key, date, parts and full English names."""
    n = day_count(bounds)
    start = bounds[0] if bounds else dt.date(2000, 1, 1)
    days = spark.range(0, n, 1, numPartitions=max(1, min(8, n // 4000 + 1)))
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return days.select(d.alias("date")).select(
        date_key("date").alias("date_id"),
        F.col("date"),
        F.year("date").cast("long").alias("date_year"),
        F.month("date").cast("long").alias("date_month"),
        F.date_format("date", "MMMM").alias("date_month_name"),
        F.dayofmonth("date").cast("long").alias("date_day"),
        F.date_format("date", "EEEE").alias("date_weekday"),
    )


def in_calendar(c, bounds) -> Column:
    if bounds is None:
        return F.lit(False)
    col = F.col(c) if isinstance(c, str) else c
    return col.between(F.lit(bounds[0]), F.lit(bounds[1]))


def stretches(keys: DataFrame, key: str, observations: DataFrame, bounds, columns,
              carry: list[str] | None = None) -> DataFrame:
    """The calendar of each key, cut on the days of its observations.

    keys: one row per key, with ``key`` and the ``carry`` columns.
    observations: ``key``, ``date`` and value columns, dated inside the
    calendar and only for keys present in ``keys``.
    columns: called with two windows, the observations up to a day and those of
    the day itself; returns the columns to compute from them.
    Returns ``key``, the carry columns, those columns, and the stretch's first and
    last day as ``date`` and ``until``. Stretches of a key cover every calendar day once."""
    carry = carry or []
    first, last = bounds or (None, None)
    # Every key starts on the first day, observed or not.
    starts = keys.select(key, *carry, F.lit(first).cast("date").alias("date"))
    by_day = Window.partitionBy(key).orderBy("date")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = by_day.rangeBetween(Window.currentRow, Window.currentRow)
    following = F.date_sub(F.lead("date").over(by_day), 1)
    # Of several rows of a day, only the last has seen them all; the others end before they start.
    return starts.unionByName(observations, allowMissingColumns=True).select(
        key, *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in carry], *columns(upto, same_day),
        "date", F.coalesce(following, F.lit(last).cast("date")).alias("until"),
    ).filter(F.col("until") >= F.col("date"))


def each_day(rows: DataFrame, first_day_only: list[str] | None = None) -> DataFrame:
    """Stretches laid out over their days, with ``date_id``. Columns named in
    ``first_day_only`` belong to a stretch's first day and are 0 on the others."""
    once = first_day_only or []
    kept = [c for c in rows.columns if c not in ("date", "until", *once)]
    days = rows.select(*kept, *once, F.col("date").alias("_first"), F.explode(F.sequence("date", "until")).alias("date"))
    return days.select(*kept, *[F.when(F.col("date") == F.col("_first"), F.col(c)).otherwise(0.0).alias(c) for c in once],
                       "date", date_key("date").alias("date_id"))


def forward_fill(keys: DataFrame, key: str, observations: DataFrame, value: str,
                 bounds, carry: list[str] | None = None) -> DataFrame:
    """Every key on every calendar day with the last non-null ``value`` on or
    before that day (NULL before the first). ``observations`` must hold at most
    one row per (key, date)."""
    rows = stretches(keys, key, observations.select(key, "date", value), bounds,
                     lambda upto, _: [F.last(value, ignorenulls=True).over(upto).alias(value)], carry)
    return each_day(rows).select(key, *(carry or []), "date_id", "date", value)


def small_side(df: DataFrame, bound: int | None = None) -> tuple[DataFrame, int]:
    """Cache a derived side, measure it and mark it for broadcast if it has at
    most ``BROADCAST_BYTES``; a larger one is joined as the planner and AQE
    see fit. Returns the frame and its size in bytes. ``bound`` is a size that
    follows from a frame already measured and saves measuring."""
    df = df.cache()
    if bound is None:
        texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType == T.StringType()]
        row = sum(texts, F.lit(16 * len(df.columns)))
        bound = df.agg(F.sum(row)).first()[0] or 0
    return (F.broadcast(df) if bound <= BROADCAST_BYTES else df), bound
