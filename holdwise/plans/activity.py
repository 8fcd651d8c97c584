"""Trading activity over periods of any length, from stored monthly summaries.

A summary holds a month's number of trades, a sketch of its tickers and a
sketch of its trade sizes. Sketches can be merged, so a year is answered from
twelve small rows instead of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions.columns import strip_ws
from holdwise.operators.gains import latest_rates
from holdwise.schemas import BYTES, DATE, LONG, table

# 2**14 registers estimate a number of tickers within 1 % (standard error).
TICKER_BITS = 14
# The rank of a quantile is off by less than 0.4 %.
SIZE_ENTRIES = 1000

SUMMARIES = table(month=DATE, trades=LONG, tickers=BYTES, sizes=BYTES)


def monthly_summaries(trades: DataFrame, fx: DataFrame, base: str = "EUR") -> DataFrame:
    """One mergeable row per calendar month with trades. A trade's size is its
    value in ``base`` at the latest rate up to its day; one before its
    currency's first rate has no size."""
    trades = trades.withColumn("ticker", strip_ws("ticker"))
    rates = latest_rates(trades.select("currency_code", "date").distinct(), fx, base)
    size = F.abs(F.col("trade_price") * F.col("amount")) / F.col("rate")
    return (
        trades.join(rates, ["currency_code", "date"]).withColumn("size", size)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("trades"), F.hll_sketch_agg("ticker", TICKER_BITS).alias("tickers"),
             F.when(F.count("size") > 0, F.kll_sketch_agg_double("size", SIZE_ENTRIES)).alias("sizes"))
    )


def activity_by_period(summaries: DataFrame, last_month, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Trades, distinct tickers and median trade size of every period of 1, 3
    and 12 months that holds a trade, by the month it ends with."""
    # A summary counts in as many periods of a length as that has months.
    ends = F.explode(F.concat(*[
        F.transform(F.sequence("month", F.add_months("month", span - 1), F.expr("INTERVAL 1 MONTH")),
                    lambda end: F.struct(F.lit(span).cast("long").alias("span_months"), end.alias("month")))
        for span in spans]))
    merged = (
        summaries.select(ends.alias("period"), "trades", "tickers", "sizes")
        .filter(F.col("period.month") <= F.lit(last_month)).groupBy("period")
        .agg(F.sum("trades").alias("trades"), F.hll_union_agg("tickers").alias("tickers"), F.kll_merge_agg_double("sizes").alias("sizes"),
             F.count("sizes").alias("months_with_sizes"))
    )
    median = F.kll_sketch_get_quantile_double("sizes", F.lit(0.5))
    return merged.select(
        F.year("period.month").cast("long").alias("date_year"), F.month("period.month").cast("long").alias("date_month"), "period.span_months",
        "trades", F.hll_sketch_estimate("tickers").alias("distinct_tickers"), F.when(F.col("months_with_sizes") > 0, median).alias("median_size"))
