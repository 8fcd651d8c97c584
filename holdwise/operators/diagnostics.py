"""Reports that explain where rows go missing or get doubled between the
raw tables and the snapshot. All are aggregate-first: the large inputs are
reduced by key before any join, so the joins run on small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions.columns import asset_key, date_key, ledger_date, strip_ws, utc_day
from holdwise.operators import timeseries as ts
from holdwise.schemas import LEDGER_ENTERED


def orphan_trades(tx: DataFrame, meta: DataFrame) -> DataFrame:
    """Ledger tickers (upper-cased, not trimmed) that match no metadata and
    silently drop out of the star schema."""
    per = (
        tx.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("amount").alias("net_amount"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return per.join(meta.select("ticker").distinct(), "ticker", "left_anti")


def currency_conflicts(assets: DataFrame) -> DataFrame:
    """Tickers with several dimension rows sharing one key."""
    return (
        assets.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("currency_code")).alias("currencies"),
            F.max(F.col("currency_code").isNull()).alias("has_null_currency"),
        )
        .filter(F.col("rows") > 1)
    )


def duplicate_price_days(prices: DataFrame) -> DataFrame:
    """Ticker-days with several distinct staged prices (NULL counts as one)."""
    return (
        prices.groupBy("date", "ticker")
        .agg(
            F.array_sort(F.collect_set("price")).alias("prices"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("rows") > 1)
    )


def _trade_totals(tx: DataFrame) -> DataFrame:
    return tx.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("amount").alias("net_amount"))


def never_priced_assets(assets: DataFrame, prices: DataFrame, tx: DataFrame, bounds) -> DataFrame:
    """Assets without a single non-null price on a calendar day, so their
    filled price is NULL every day and their value stays 0."""
    keys = assets.select("ticker_id", "ticker").dropDuplicates(["ticker_id"])
    priced = (
        prices.filter(F.col("price").isNotNull() & ts.in_calendar("date", bounds))
        .select("ticker").distinct()
    )
    unpriced = keys.join(priced, "ticker", "left_anti")
    return unpriced.join(_trade_totals(tx), "ticker", "left").select(
        "ticker_id", "ticker",
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        "net_amount",
    )


def price_staleness(assets: DataFrame, prices: DataFrame, bounds, as_of) -> DataFrame:
    """Last calendar day up to as_of with a real (not filled) quote, and its age."""
    keys = assets.select("ticker_id", "ticker").dropDuplicates(["ticker_id"])
    last = (
        prices.filter(F.col("price").isNotNull() & ts.in_calendar("date", bounds))
        .groupBy("ticker").agg(F.max("date").alias("last_quote_date"))
    )
    return keys.join(last, "ticker", "left").select(
        "ticker_id", "last_quote_date",
        F.datediff(F.lit(as_of), F.col("last_quote_date")).cast("int").alias("days_stale"),
    )


def fx_rate_staleness(assets: DataFrame, fx: DataFrame, bounds, as_of) -> DataFrame:
    """Per asset currency: the last calendar day up to as_of with a real
    (not filled) rate, and its age in days; NULL when never rated (always
    so for the base currency, which has no rate)."""
    currencies = assets.filter(F.col("currency_code").isNotNull()).select("currency_code").distinct()
    last = (
        fx.filter(F.col("rate").isNotNull() & ts.in_calendar("date", bounds))
        .groupBy("currency_code").agg(F.max("date").alias("last_rate_date"))
    )
    return currencies.join(last, "currency_code", "left").select(
        "currency_code", "last_rate_date",
        F.datediff(F.lit(as_of), F.col("last_rate_date")).cast("int").alias("days_stale"),
    )


def fx_coverage_gaps(tx: DataFrame, assets: DataFrame, fx: DataFrame, bounds, base: str) -> DataFrame:
    """Per non-base asset currency: its first rated calendar day and the
    number of trade-fact rows of its assets dated on a calendar day before
    it (every calendar-dated trade when it is never rated)."""
    rows = assets.groupBy("ticker_id").agg(F.count(F.lit(1)).alias("dim_rows"))
    currencies = (
        assets.filter(F.col("currency_code").isNotNull() & (F.col("currency_code") != F.lit(base)))
        .select("ticker_id", "currency_code").distinct()
    )
    first = (
        fx.filter(F.col("rate").isNotNull() & ts.in_calendar("date", bounds))
        .groupBy("currency_code").agg(F.min("date").alias("first_rate_date"))
    )
    days = (
        tx.filter(ts.in_calendar("date", bounds))
        .groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("n"))
        .select(asset_key("ticker").alias("ticker_id"), "date", "n")
        .join(rows, "ticker_id")
    )
    per_currency = currencies.select("currency_code").distinct().join(first, "currency_code", "left")
    gaps = (
        days.join(currencies, "ticker_id")
        .join(per_currency, "currency_code")
        .filter(F.col("first_rate_date").isNull() | (F.col("date") < F.col("first_rate_date")))
        .groupBy("currency_code")
        .agg(F.sum(F.col("n") * F.col("dim_rows")).cast("long").alias("trades"))
    )
    return per_currency.join(gaps, "currency_code").select(
        "currency_code", date_key("first_rate_date").alias("first_rate_date_id"), "trades",
    ).filter(F.col("trades") > 0)


def ticker_variants(raw_ledger: DataFrame) -> DataFrame:
    """Normal forms (trimmed, upper-cased) typed in two or more raw spellings."""
    return (
        raw_ledger.filter(F.col("ticker").isNotNull())
        .groupBy(F.upper(strip_ws("ticker")).alias("ticker"))
        .agg(
            F.array_sort(F.collect_set("ticker")).alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.size("spellings") >= 2)
    )


def repeated_ledger_lines(raw_ledger: DataFrame) -> DataFrame:
    """Ledger lines entered more than once with identical values.

    Few lines are, so counting before the shuffle would keep nearly every line in memory."""
    return (
        raw_ledger.select(*LEDGER_ENTERED).repartition(*LEDGER_ENTERED).groupBy(*LEDGER_ENTERED)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def late_arrivals(raw_ledger: DataFrame) -> DataFrame:
    """Per nightly load: rows, rows older than a day, and the largest lag."""
    lag = F.datediff(utc_day("loaded_at"), ledger_date("trade_date"))
    return (
        raw_ledger.select("loaded_at", lag.alias("lag"))
        .groupBy("loaded_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > 1).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def catalog_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Added, removed and changed catalog rows, matched on tickers as stored."""
    o = old.select("tickers", F.col("asset_name").alias("old_asset_name"),
                   F.col("exchange_code").alias("old_exchange_code"), F.lit(True).alias("_o"))
    n = new.select("tickers", F.col("asset_name").alias("new_asset_name"),
                   F.col("exchange_code").alias("new_exchange_code"), F.lit(True).alias("_n"))
    j = o.join(n, "tickers", "full_outer")
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(
            ~F.col("old_asset_name").eqNullSafe(F.col("new_asset_name"))
            | ~F.col("old_exchange_code").eqNullSafe(F.col("new_exchange_code")),
            F.lit("changed"),
        )
    )
    return j.select(
        "tickers", change.alias("change"),
        "old_asset_name", "new_asset_name", "old_exchange_code", "new_exchange_code",
    ).filter(F.col("change").isNotNull())
