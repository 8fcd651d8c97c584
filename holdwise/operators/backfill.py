"""Which price and rate history is still to be fetched.

The nightly load fetches the latest quotes only, so a trade entered late
leaves a gap before the first quote of its asset or currency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.operators.gains import SMALLEST_MATCH

# A quote serves its own day and this many days after it.
QUOTE_DAYS = 7
CODE = ["kind", "code"]


def history_backfill_plan(tx: DataFrame, assets: DataFrame, prices: DataFrame, fx: DataFrame,
                          floor: dt.date, as_of: dt.date, base: str = "EUR") -> DataFrame:
    """The longest runs of days, up to ``as_of``, that need a quote and have
    none on them or in the ``QUOTE_DAYS`` days before.

    A ticker needs a price while its position is open, long or short; a
    currency other than ``base`` needs a rate from its first trade on. Only
    trades of known assets dated from ``floor`` on count. A state changes only
    where a trade or quote is dated or a quote runs out, so the work grows
    with those and not with the days between."""
    trades = tx.filter(F.col("date").between(F.lit(floor), F.lit(as_of))).join(
        assets.select("ticker").distinct(), "ticker", "left_semi")
    changes = [
        trades.groupBy(F.lit("price").alias("kind"), F.col("ticker").alias("code"), "date")
        .agg(F.sum("amount").alias("need")),
        trades.filter(F.col("currency_code") != base)
        .groupBy(F.lit("rate").alias("kind"), F.col("currency_code").alias("code"))
        .agg(F.min("date").alias("date"), F.lit(1.0).alias("need")),
    ]
    quotes = [
        df.filter(F.col(value).isNotNull() & (F.col("date") <= F.lit(as_of)))
        .select(F.lit(kind).alias("kind"), F.col(code).alias("code"), F.col("date").alias("quoted"))
        for df, kind, code, value in ((prices, "price", "ticker", "price"), (fx, "rate", "currency_code", "rate"))
    ]
    # A quote also marks the first day that it no longer serves.
    marks = quotes[0].unionByName(quotes[1]).select(
        *CODE, "quoted", F.explode(F.array("quoted", F.date_add("quoted", QUOTE_DAYS + 1))).alias("date"))
    days = changes[0].unionByName(changes[1]).unionByName(marks, allowMissingColumns=True).filter(F.col("date") <= F.lit(as_of))
    by_day = Window.partitionBy(*CODE).orderBy("date")
    served = F.coalesce(F.date_add(F.max("quoted").over(by_day), QUOTE_DAYS) >= F.col("date"), F.lit(False))
    needed = F.abs(F.coalesce(F.sum("need").over(by_day), F.lit(0.0))) >= SMALLEST_MATCH
    # Rows of one day all see the whole day, and the last of them stands for it.
    stretches = days.select(
        *CODE, "date", F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.lit(as_of)).alias("until"),
        (needed & ~served).alias("missing")).filter(F.col("until") >= F.col("date"))
    # Stretches follow each other without a break, so those between two that miss nothing are one run.
    run = F.count_if(~F.col("missing")).over(by_day)
    return (
        stretches.withColumn("run", run).filter("missing").groupBy(*CODE, "run")
        .agg(F.min("date").alias("first_day"), F.max("until").alias("last_day"))
        .select(*CODE, "first_day", "last_day",
                (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"))
    )
