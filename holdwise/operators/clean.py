"""Staging: typed, normalised views of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions.columns import ledger_date, quote_day, strip_ws, whole_date


def clean_transactions(raw_ledger: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ledger row (identical rows are separate trades): parsed
    date, upper-cased ticker (not trimmed) and currency. ``keep`` names raw
    columns to carry along unchanged."""
    return raw_ledger.select(
        ledger_date("trade_date").alias("date"),
        F.upper("ticker").alias("ticker"),
        F.col("trade_price"),
        F.upper("currency_code").alias("currency_code"),
        F.col("amount"),
        *(keep or []),
    )


def staged_quotes(raw_prices: DataFrame) -> DataFrame:
    """Quote day, upper-cased ticker and price of every raw quote, repeats included."""
    return raw_prices.select(
        quote_day("dates").alias("date"),
        F.upper("tickers").alias("ticker"),
        F.col("price"),
    )


def clean_prices(raw_prices: DataFrame) -> DataFrame:
    """Distinct (quote day, upper-cased ticker, price). Two different prices
    for one ticker-day both stay; exact repeats collapse.

    Few quotes are repeated, so looking for repeats before the shuffle would only
    fill memory. What follows per ticker and day needs no further shuffle."""
    return staged_quotes(raw_prices).repartition("ticker", "date").distinct()


def clean_fx_rates(raw_fx: DataFrame) -> DataFrame:
    """One rate per (day, currency): the mean of every non-null observation,
    repeated observations each counting."""
    return (
        raw_fx.select(
            whole_date("dates").alias("date"),
            F.upper("currency_code").alias("currency_code"),
            F.col("rate"),
        )
        .groupBy("date", "currency_code")
        .agg(F.avg("rate").alias("rate"))
    )


def clean_metadata(raw_catalog: DataFrame) -> DataFrame:
    """Distinct (ticker, name, exchange) with ticker and exchange trimmed of
    any white space and upper-cased; the name is kept as given."""
    return raw_catalog.select(
        F.upper(strip_ws("tickers")).alias("ticker"),
        F.col("asset_name"),
        F.upper(strip_ws("exchange_code")).alias("exchange_code"),
    ).distinct()
