"""Yearly return on the money actually paid in and taken out.

The return is the rate at which all payments, grown until today, add up to
today's value. That equation can have several solutions or none, so it is not
handed to a solver that starts somewhere and takes what it finds: the balance
is computed at fixed growth factors and at the turning points between them,
and every change of sign is narrowed down to a rate.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Yearly growth factors searched: rates from -99 % to 1000 %.
LOWEST, HIGHEST = 0.01, 11.0
# Neighbouring factors differ by a tenth, and 1 (a rate of 0) is one of them.
GROWTHS = [LOWEST, *(exp(i / 10) for i in range(int(10 * log(LOWEST)), int(10 * log(HIGHEST)) + 1)), HIGHEST]
HALVINGS = 45
# Smaller positions are float residue and need no price.
SMALLEST_POSITION = 1e-6


def _balance(growth: Column) -> Column:
    """What the flows would have grown to, less today's value."""
    grown = F.aggregate("flows", F.lit(0.0), lambda sum, flow: sum + flow["amount"] * F.pow(growth, flow["years"]))
    return grown - F.col("market_value_base")


def _slope(growth: Column) -> Column:
    """How the balance changes with the logarithm of the growth factor."""
    return F.aggregate("flows", F.lit(0.0), lambda sum, flow: sum + flow["amount"] * flow["years"] * F.pow(growth, flow["years"]))


def _neighbours(points: str, test: Callable[[Column, Column], Column]) -> Column:
    """Pairs of neighbouring points that pass a test."""
    pair = F.transform(F.sequence(F.lit(1), F.size(points) - 1), lambda i: F.struct(
        F.get(points, i - 1).alias("low"), F.get(points, i).alias("high")))
    return F.filter(pair, lambda p: test(p["low"], p["high"]))


def _crossing(pair: Column, function: Callable[[Column], Column], at_low: str) -> Column:
    """The growth factor between two points at which ``function`` changes its sign."""
    low, width = pair["low"]["growth"], pair["high"]["growth"] - pair["low"]["growth"]

    def halve(growth: Column, times: Column) -> Column:
        middle = growth + width * F.pow(F.lit(0.5), times)
        return F.when((function(middle) > 0) == (pair["low"][at_low] > 0), middle).otherwise(growth)

    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), low, halve)


def with_annual_return(assets: DataFrame) -> DataFrame:
    """Add ``annual_return`` to rows with ``flows``, an array of (years until
    today, amount), and ``market_value_base``: the rate nearest 0 that solves
    the equation (the lower of two equally near), NULL if none does."""
    growths = F.array(*map(F.lit, GROWTHS))
    # Each step is a projection of its own, so that nothing is computed twice.
    return (
        assets
        .withColumn("points", F.transform(growths, lambda g: F.struct(
            g.alias("growth"), _balance(g).alias("balance"), _slope(g).alias("slope"))))
        # Between two balances of one sign that lean towards 0, the curve turns and may touch or cross it.
        .withColumn("turns", F.transform(_neighbours("points", lambda low, high: (
            (low["balance"] * high["balance"] > 0) & (low["balance"] * low["slope"] < 0) & (high["balance"] * high["slope"] > 0))),
            lambda pair: _crossing(pair, _slope, "slope")))
        .withColumn("points", F.array_sort(F.concat(
            F.transform("points", lambda p: F.struct(p["growth"].alias("growth"), p["balance"].alias("balance"))),
            F.transform("turns", lambda g: F.struct(g.alias("growth"), _balance(g).alias("balance"))))))
        .withColumn("solutions", F.concat(
            F.transform(F.filter("points", lambda p: p["balance"] == 0), lambda p: p["growth"]),
            F.transform(_neighbours("points", lambda low, high: low["balance"] * high["balance"] < 0),
                        lambda pair: _crossing(pair, _balance, "balance"))))
        .withColumn("annual_return", F.array_min(F.transform("solutions", lambda g: F.struct(F.round(F.abs(g - 1), 9), g.alias("growth"))))["growth"] - 1)
        .drop("points", "turns", "solutions")
    )


def money_weighted_returns(closing: DataFrame, flows: DataFrame, as_of) -> DataFrame:
    """Per asset, and for all together in a row without ``ticker_id``: base
    cost and value on ``as_of``, and the yearly return on the money put in.

    closing: the snapshot's rows of ``as_of`` with each asset's price; flows:
    daily trade flows. An asset is unknown if a trade had no rate to convert
    it or an open position has no price: its return is NULL, and the total
    leaves it out. An asset's flows are one row, with one entry per day."""
    payments = flows.groupBy("ticker_id").agg(
        F.collect_list(F.struct((F.datediff(F.lit(as_of), "date") / 365).alias("years"), F.col("daily_cost_base").alias("amount"))).alias("flows"),
        F.bool_or(F.col("daily_cost").isNotNull() & F.col("daily_cost_base").isNull()).alias("unrated"),
    )
    unpriced = F.col("asset_price").isNull() & (F.abs("cumulative_amount") >= SMALLEST_POSITION)
    values = ["cumulative_cost_base", "market_value_base"]
    paid = F.filter("flows", lambda flow: flow["amount"] != 0)
    assets = closing.join(payments, "ticker_id", "left").select(
        "ticker_id", *values, (unpriced | F.coalesce("unrated", F.lit(False))).alias("unknown"),
        F.coalesce(paid, F.array().cast(payments.schema["flows"].dataType)).alias("flows")).cache()

    known = assets.filter("NOT unknown")
    days = known.select(F.explode("flows").alias("flow")).groupBy("flow.years").agg(F.sum("flow.amount").alias("amount"))
    total = known.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in values]).join(
        days.agg(F.collect_list(F.struct("years", "amount")).alias("flows")))
    rows = assets.unionByName(total.select(F.lit(None).cast("long").alias("ticker_id"), *values, F.lit(False).alias("unknown"), "flows"))
    # The search is long for an asset with many trades, so assets are spread over all cores.
    rows = rows.repartition(assets.sparkSession.sparkContext.defaultParallelism * 2, "ticker_id")
    return with_annual_return(rows).select("ticker_id", *values, F.when(~F.col("unknown"), F.col("annual_return")).alias("annual_return"))
