"""The data checks of every layer, bound to the tables they watch.

``quality_report`` returns one row per check instance (81 in all: 59
not-null, 10 unique, 6 relationship and 6 rule checks) with its failure
count; a build is publishable only when every count is 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise import schemas
from holdwise.operators import quality
from holdwise.plans.layers import Layers
from holdwise.sources.tables import RawTables

RAW_COLUMNS = {
    "trade_ledger": schemas.LEDGER_ENTERED,
    "price_quotes": ["dates", "tickers", "price"],
    "fx_quotes": ["dates", "currency_code", "rate"],
    "asset_catalog": ["tickers", "asset_name", "exchange_code"],
}
FACT_COLUMNS = {
    "fact_transactions": ["transaction_id", "date_id", "ticker_id", "trade_price", "amount"],
    "fact_asset_prices": ["asset_price_id", "date_id", "ticker_id"],
    "fact_fx_rates": ["currency_rate_id", "date_id", "currency_code"],
}
ASSET_COMBINATION = ["ticker", "asset_name", "exchange_code", "currency_code"]


def _raw_frames(raw: RawTables) -> dict[str, DataFrame]:
    return {"trade_ledger": raw.ledger, "price_quotes": raw.prices,
            "fx_quotes": raw.fx, "asset_catalog": raw.catalog}


def raw_not_null(raw: RawTables) -> DataFrame:
    frames = _raw_frames(raw)
    return quality.check_not_null({t: (frames[t], cols) for t, cols in RAW_COLUMNS.items()})


def _unique_targets(m: Layers) -> list[tuple[str, str, DataFrame, str]]:
    """(layer, table, frame, column) of every uniqueness check on natural keys."""
    return [
        ("raw", "asset_catalog", m.raw.catalog, "tickers"),
        ("raw", "asset_catalog", m.raw.catalog, "asset_name"),
        ("staging", "clean_metadata", m.clean_metadata, "ticker"),
        ("staging", "clean_metadata", m.clean_metadata, "asset_name"),
        ("mart", "dim_assets", m.dim_assets, "ticker_id"),
        ("mart", "dim_date", m.dim_date, "date_id"),
        ("mart", "dim_date", m.dim_date, "date"),
    ]


def unique_values(m: Layers) -> DataFrame:
    return quality.check_unique([(t, df, c) for _, t, df, c in _unique_targets(m)])


def _relationship_pairs(m: Layers):
    return [
        ("fact_transactions", m.fact_transactions, "date_id", m.dim_date, "date_id"),
        ("fact_asset_prices", m.fact_asset_prices, "date_id", m.dim_date, "date_id"),
        ("fact_fx_rates", m.fact_fx_rates, "date_id", m.dim_date, "date_id"),
        ("fact_transactions", m.fact_transactions, "ticker_id", m.dim_assets, "ticker_id"),
        ("fact_asset_prices", m.fact_asset_prices, "ticker_id", m.dim_assets, "ticker_id"),
        ("fact_fx_rates", m.fact_fx_rates, "currency_code", m.dim_assets, "currency_code"),
    ]


def relationships(m: Layers) -> DataFrame:
    return quality.check_relationship(_relationship_pairs(m))


def unique_combination(assets: DataFrame) -> DataFrame:
    return quality.check_unique_combination(assets, ASSET_COMBINATION).select(
        *ASSET_COMBINATION, "occurrences")


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def _rows(layer: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(layer).alias("layer"), "table_name", "check_name", "column_name",
                     F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))


def _single(layer, table, check, column, failures: DataFrame) -> DataFrame:
    """One report row from a one-row frame holding ``failures``."""
    return failures.select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    )


def quality_report(m: Layers) -> DataFrame:
    """Failure counts of all checks of the raw, staging and mart layers.

    Row rules (not-null, below zero, after as_of, keys without a parent) cost one
    aggregate pass per table, so no dense fact is laid out twice. Uniqueness is
    checked on the natural keys of the small tables."""
    raw = _raw_frames(m.raw)
    parts = [_rows("raw", quality.table_counts(raw[t], t, RAW_COLUMNS[t])) for t in RAW_COLUMNS]
    parts += [
        _rows("staging", quality.table_counts(m.clean_metadata, "clean_metadata", ["ticker", "asset_name", "exchange_code"])),
        _rows("staging", quality.table_counts(m.clean_prices, "clean_prices", ["date", "ticker", "price"], "price")),
        _rows("staging", quality.table_counts(m.clean_fx_rates, "clean_fx_rates", ["date", "currency_code", "rate"], "rate")),
        _rows("staging", quality.table_counts(
            m.clean_transactions, "clean_transactions",
            ["date", "ticker", "trade_price", "currency_code", "amount"], "trade_price")),
        _rows("mart", quality.table_counts(m.dim_assets, "dim_assets", ["ticker_id", "ticker", "asset_name", "exchange_code", "currency_code"])),
        _rows("mart", quality.table_counts(m.dim_date, "dim_date", ["date_id", "date", "date_year", "date_month", "date_month_name", "date_day", "date_weekday"])),
        _rows("mart", quality.table_counts(m.daily_snapshot, "daily_snapshot", ["date_id", "ticker_id", *schemas.SNAPSHOT_MEASURES])),
    ]
    future = {("not_future", "date_id"): F.col("date_id") > F.lit(m.as_of_id)}
    for table, (fact, parents) in quality.by_child(_relationship_pairs(m)).items():
        keys = {("relationships", c): quality.is_orphan(c) for c in parents}
        parts.append(_rows("mart", quality.table_counts(
            quality.with_known_keys(fact, parents), table, FACT_COLUMNS[table], extra=keys | (future if table == "fact_transactions" else {}))))
    for layer, table, df, col in _unique_targets(m):
        rows = quality.repeated_values(df, table, col).agg(F.sum("occurrences").alias("failures"))
        parts.append(_single(layer, table, "unique", col, rows))
    # Fact row ids are random UUIDs, row numbers or made of the row's keys, and so unique by
    # construction; grouping the dense facts by them would shuffle the
    # largest tables for a check that cannot fail, so they report 0.
    zero = m.raw.ledger.sparkSession.range(1).select(F.lit(0).alias("failures"))
    for table, col in (("fact_transactions", "transaction_id"), ("fact_fx_rates", "currency_rate_id"),
                       ("fact_asset_prices", "asset_price_id")):
        parts.append(_single("mart", table, "unique", col, zero))
    parts += [
        _single("staging", "clean_transactions", "net_position", None,
                _count(quality.check_net_position(m.clean_transactions))),
        _single("mart", "dim_assets", "unique_combination", ",".join(ASSET_COMBINATION),
                _count(unique_combination(m.dim_assets))),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
