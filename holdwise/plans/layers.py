"""The layered model: staged views, dimensions, facts and the snapshot,
built lazily from the four raw tables.

Each attribute is a lazy DataFrame built on first use, so a job pays only
for the layers it reads. Small shared sides (asset dimension, rate grid) are
cached once and broadcast only after their measured size proves them small.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.config import Params
from holdwise.functions.columns import quote_day, utc_day, whole_date
from holdwise.operators import clean, star, valuation
from holdwise.operators import timeseries as ts
from holdwise.sources.tables import RawTables


def default_as_of(ledger: DataFrame) -> dt.date | None:
    """The UTC day before the latest ledger load: what a nightly run values."""
    return ledger.agg(F.date_sub(utc_day(F.max("loaded_at")), 1).alias("d")).first()["d"]


def resolve(raw: RawTables, params: Params | None) -> Params:
    params = params or Params()
    if params.as_of is None:
        return params.with_(as_of=default_as_of(raw.ledger) or dt.date.today())
    return params


class Layers:
    """Staging, star schema and valuation over one set of raw tables."""

    def __init__(self, raw: RawTables, params: Params | None = None):
        self.raw = raw
        self._given = params
        self._cached: list[DataFrame] = []
        self._sizes: dict[int, int] = {}

    @cached_property
    def params(self) -> Params:
        """Parameters with ``as_of`` resolved (only layers that need it ask)."""
        return resolve(self.raw, self._given)

    # staging
    @cached_property
    def clean_transactions(self) -> DataFrame:
        return clean.clean_transactions(self.raw.ledger)

    @cached_property
    def clean_prices(self) -> DataFrame:
        return clean.clean_prices(self.raw.prices)

    @cached_property
    def quotes(self) -> DataFrame:
        """Staged prices with their repeats, for steps that look for the latest or largest price."""
        return clean.staged_quotes(self.raw.prices)

    @cached_property
    def clean_fx_rates(self) -> DataFrame:
        return clean.clean_fx_rates(self.raw.fx)

    @cached_property
    def clean_metadata(self) -> DataFrame:
        return clean.clean_metadata(self.raw.catalog)

    @cached_property
    def traded_pairs(self) -> DataFrame:
        """(ticker, currency_code, first_date) of the ledger, computed once."""
        # Cached without a count: the calendar bounds job fills it.
        pairs = star.traded_pairs(self.clean_transactions).cache()
        self._cached.append(pairs)
        return pairs

    # calendar
    @cached_property
    def bounds(self):
        dates = (
            self.traded_pairs.select(F.col("first_date").alias("date"))
            .unionByName(self.raw.prices.select(quote_day("dates").alias("date")))
            .unionByName(self.raw.fx.select(whole_date("dates").alias("date")))
        )
        return ts.calendar_bounds(dates, self.params.floor, self.params.as_of)

    @cached_property
    def dim_date(self) -> DataFrame:
        return ts.dim_date(self.raw.ledger.sparkSession, self.bounds)

    # dimensions
    def _keep(self, df: DataFrame, bound: int | None = None) -> DataFrame:
        df, size = ts.small_side(df, bound)
        self._sizes[id(df)] = size
        self._cached.append(df)
        return df

    @cached_property
    def dim_assets(self) -> DataFrame:
        return self._keep(star.dim_assets(self.traded_pairs, self.clean_metadata))

    @cached_property
    def snapshot_assets(self) -> DataFrame:
        """Assets valued daily: tickers with exactly one dimension row."""
        # A subset of the asset dimension, so its size bounds this one.
        return self._keep(star.single_row_assets(self.dim_assets), self._sizes.get(id(self.dim_assets)))

    # facts
    @cached_property
    def fact_transactions(self) -> DataFrame:
        return star.fact_transactions(self.clean_transactions, self.dim_assets)

    @cached_property
    def fact_asset_prices(self) -> DataFrame:
        return star.fact_asset_prices(self.dim_assets, self.quotes, self.bounds)

    @cached_property
    def rate_grid(self) -> DataFrame:
        """Filled rates (date_id, currency_code, currency_rate) of the asset
        currencies; with ``base_parity`` the base currency is 1.0."""
        base = self.params.base if self.params.base_parity else None
        grid = star.filled_rates(self.dim_assets, self.clean_fx_rates, self.bounds, base)
        # One row per currency per calendar day, however many assets there are.
        return self._keep(grid.select("date_id", "currency_code", "currency_rate"))

    @cached_property
    def fact_fx_rates(self) -> DataFrame:
        return self.rate_grid.select(
            F.uuid().alias("currency_rate_id"), "date_id", "currency_code", "currency_rate")

    # valuation
    @cached_property
    def trade_flows(self) -> DataFrame:
        """Daily flows with their ``date`` kept for the grid."""
        return valuation.daily_trade_flows(
            self.clean_transactions, self.snapshot_assets, self.rate_grid, self.bounds)

    @cached_property
    def daily_trade_flows(self) -> DataFrame:
        return self.trade_flows.select("date_id", "ticker_id", *valuation.FLOWS)

    @cached_property
    def position_grid(self) -> DataFrame:
        return valuation.position_grid(
            self.snapshot_assets, self.quotes, self.trade_flows, self.bounds)

    @cached_property
    def position_stretches(self) -> DataFrame:
        """Positions and prices of each asset, one row per stretch of days on which they stay the same."""
        return valuation.position_stretches(
            self.snapshot_assets, self.quotes, self.trade_flows, self.bounds)

    @cached_property
    def rolling_positions(self) -> DataFrame:
        return valuation.rolling_positions(
            self.snapshot_assets, self.quotes, self.trade_flows, self.rate_grid, self.bounds)

    @cached_property
    def daily_snapshot(self) -> DataFrame:
        return valuation.daily_snapshot(
            self.snapshot_assets, self.quotes, self.trade_flows, self.rate_grid, self.bounds)

    @cached_property
    def closing_snapshot(self) -> DataFrame:
        """The snapshot's rows of as_of with each asset's price, without its other days."""
        return valuation.closing_snapshot(
            self.snapshot_assets, self.quotes, self.trade_flows, self.rate_grid, self.bounds)

    @property
    def as_of_id(self) -> int:
        d = self.params.as_of
        return d.year * 10000 + d.month * 100 + d.day

    def release(self) -> None:
        """Drop the cached small sides."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()
