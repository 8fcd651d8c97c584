"""Star schema: asset and calendar dimensions, trade fact, dense price and
rate facts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.functions.columns import asset_key, date_key
from holdwise.operators import timeseries as ts


def traded_pairs(tx: DataFrame) -> DataFrame:
    """Distinct (ticker, currency_code) of the trades, NULL ticker included,
    with the earliest trade date of each: one aggregate that feeds both the
    asset dimension and the calendar start. Partial aggregation keeps a hot
    ticker to one row per input partition before the shuffle."""
    return tx.groupBy("ticker", "currency_code").agg(F.min("date").alias("first_date"))


def dim_assets(tx: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct traded (ticker, currency) pairs that have metadata.

    ``tx`` holds trades or already-distinct pairs. A NULL currency is a
    value. The key depends on the ticker alone, so a ticker traded in two
    currencies gets two rows with one key."""
    pairs = tx.filter(F.col("ticker").isNotNull()).select("ticker", "currency_code").distinct()
    return (
        pairs.join(meta, "ticker")
        .select(
            asset_key("ticker").alias("ticker_id"),
            "ticker", "asset_name", "exchange_code", "currency_code",
        )
        .distinct()
    )


def single_row_assets(assets: DataFrame) -> DataFrame:
    """Assets valued in the snapshot: tickers with exactly one dimension row.
    Others fail the key's uniqueness check and are left out."""
    return (
        assets.groupBy("ticker_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("ticker").alias("ticker"),
            F.first("currency_code").alias("currency_code"),
        )
        .filter(F.col("n") == 1)
        .drop("n")
    )


def fact_transactions(tx: DataFrame, assets: DataFrame) -> DataFrame:
    """One row per staged trade of a known asset (per matching dimension row).
    Dates outside the calendar are kept. The row id is a number after a random
    label of the build: ids of neighbouring rows are alike, so they take little space in files."""
    keys = assets.select("ticker", "ticker_id")
    build = F.lit(f"{uuid.uuid4().hex[:16]}-")
    return tx.join(keys, "ticker").select(
        F.concat(build, F.monotonically_increasing_id()).alias("transaction_id"),
        date_key("date").alias("date_id"),
        "ticker_id", "trade_price", "amount",
    )


def day_prices(prices: DataFrame, bounds) -> DataFrame:
    """One price per (ticker, calendar day): the largest non-null staged
    price. Partial aggregation runs before the shuffle."""
    return (
        prices.filter(F.col("price").isNotNull() & ts.in_calendar("date", bounds))
        .groupBy("ticker", "date")
        .agg(F.max("price").alias("day_price"))
    )


def asset_quotes(assets: DataFrame, prices: DataFrame, bounds) -> DataFrame:
    """(ticker_id, date, price) of the assets' non-null prices on calendar days.
    ``assets`` has one row per ticker."""
    return prices.filter(F.col("price").isNotNull() & ts.in_calendar("date", bounds)).join(
        assets.select("ticker", "ticker_id"), "ticker").select("ticker_id", "date", "price")


def latest_price(upto) -> Column:
    """The largest price of the latest day that has one, in a window over the days so far.

    The window finds it among all quotes, so they need not be grouped by day before."""
    return F.max(F.when(F.col("price").isNotNull(), F.struct("date", "price"))).over(upto)["price"]


def filled_prices(assets: DataFrame, prices: DataFrame, bounds) -> DataFrame:
    """Each distinct asset key on every calendar day with its last price, with
    ``rows``, the number of dimension rows of the key."""
    keys = assets.groupBy("ticker_id").agg(
        F.first("ticker").alias("ticker"), F.count(F.lit(1)).alias("rows"))
    return ts.each_day(ts.stretches(keys, "ticker_id", asset_quotes(keys, prices, bounds), bounds,
                                    lambda upto, _: [latest_price(upto).alias("asset_price")], carry=["rows"]))


def fact_asset_prices(assets: DataFrame, prices: DataFrame, bounds) -> DataFrame:
    """One row per (calendar day, dimension row) with the last known price;
    NULL before the first quote, no staleness limit. The row id is made of the
    asset, its dimension row and the day: ids of neighbouring rows are alike, so
    they take little space in files."""
    filled = filled_prices(assets, prices, bounds)
    return filled.select(
        "date_id", "ticker_id", "asset_price",
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_copy"),
    ).select(F.concat_ws("-", "ticker_id", "_copy", "date_id").alias("asset_price_id"), "date_id", "ticker_id", "asset_price")


def rate_currencies(assets: DataFrame) -> DataFrame:
    return assets.filter(F.col("currency_code").isNotNull()).select("currency_code").distinct()


def filled_rates(assets: DataFrame, fx: DataFrame, bounds, base: str | None = None) -> DataFrame:
    """Every asset currency on every calendar day with the last known rate.

    Rates of currencies no asset uses are dropped. With ``base`` given, that
    currency gets a rate of 1.0 on every day (parity) and only it gains one."""
    currencies = rate_currencies(assets)
    obs = (
        fx.filter(F.col("rate").isNotNull() & ts.in_calendar("date", bounds))
        .join(currencies, "currency_code", "left_semi")
        .select("currency_code", "date", F.col("rate").alias("currency_rate"))
    )
    if base is not None:
        obs = obs.filter(F.col("currency_code") != F.lit(base))
    filled = ts.forward_fill(currencies, "currency_code", obs, "currency_rate", bounds)
    if base is not None:
        filled = filled.withColumn(
            "currency_rate",
            F.when(F.col("currency_code") == F.lit(base), F.lit(1.0)).otherwise(F.col("currency_rate")),
        )
    return filled


def fact_fx_rates(assets: DataFrame, fx: DataFrame, bounds) -> DataFrame:
    """Dense daily rate series with a random row id."""
    return filled_rates(assets, fx, bounds).select(
        F.uuid().alias("currency_rate_id"), "date_id", "currency_code", "currency_rate")
