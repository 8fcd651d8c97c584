"""Query entry points: each takes a SparkSession and the folder holding the
raw tables (``<root>/<table>.parquet``) and returns a lazy DataFrame.

Valuation parameters are keyword arguments; ``as_of`` defaults to the UTC
day before the latest ledger load and ``floor`` to 2000-01-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.config import DEFAULT_FLOOR, Params
from holdwise.operators import (
    backfill, clean, diagnostics, gains, matching, money_weighted, price_signals, quality, reports, valuation, worklists,
)
from holdwise.plans.layers import Layers, resolve
from holdwise.plans import activity, checks, quarantine, repair
from holdwise.session import fresh_dir
from holdwise.sources import payloads, store
from holdwise.sources.tables import RawTables, ledger_scan as _scan_ledger, read_table
from holdwise.streaming.jobs import bad_line


def layers(spark: SparkSession, root: str, as_of=None, floor=DEFAULT_FLOOR,
           base_parity: bool = False) -> Layers:
    return Layers(RawTables.read(spark, root), Params(as_of=as_of, floor=floor, base_parity=base_parity))


# sources
def ledger_scan(spark, root) -> DataFrame:
    return _scan_ledger(spark, f"{root.rstrip('/')}/trade_ledger.parquet")


def _parsed(parsed: tuple[DataFrame, DataFrame], rejects: str | None) -> DataFrame:
    """The parsed rows; rejected responses are appended to the ``rejects``
    table (default: a new folder in the shared work folder)."""
    rows, bad = parsed
    store.append_load(bad, rejects or fresh_dir(rows.sparkSession, "rejects"))
    return rows


def price_payloads(spark, root, rejects=None) -> DataFrame:
    return _parsed(payloads.price_payloads(read_table(spark, root, "price_responses")), rejects)


def metadata_payloads(spark, root, rejects=None) -> DataFrame:
    return _parsed(payloads.metadata_payloads(read_table(spark, root, "metadata_responses")), rejects)


def fx_payloads(spark, root, rejects=None) -> DataFrame:
    return _parsed(payloads.fx_payloads(read_table(spark, root, "fx_responses")), rejects)


def payload_rejects(spark, root) -> DataFrame:
    return payloads.payload_rejects(
        read_table(spark, root, "price_responses"),
        read_table(spark, root, "metadata_responses"),
        read_table(spark, root, "fx_responses"),
    )


def catalog_diff(spark, root) -> DataFrame:
    new = payloads.metadata_payloads(read_table(spark, root, "metadata_responses"))[0]
    return diagnostics.catalog_diff(read_table(spark, root, "asset_catalog"), new)


# work lists
def active_tickers(spark, root) -> DataFrame:
    return worklists.active_tickers(read_table(spark, root, "trade_ledger"))


def all_tickers(spark, root) -> DataFrame:
    return worklists.all_tickers(read_table(spark, root, "trade_ledger"))


def active_currencies(spark, root) -> DataFrame:
    return worklists.active_currencies(read_table(spark, root, "trade_ledger"))


# staging
def clean_transactions(spark, root) -> DataFrame:
    return layers(spark, root).clean_transactions


def clean_prices(spark, root) -> DataFrame:
    return layers(spark, root).clean_prices


def clean_fx_rates(spark, root) -> DataFrame:
    return layers(spark, root).clean_fx_rates


def clean_metadata(spark, root) -> DataFrame:
    return layers(spark, root).clean_metadata


# star schema and valuation
def dim_assets(spark, root, **kw) -> DataFrame:
    return layers(spark, root, **kw).dim_assets


def dim_date(spark, root, **kw) -> DataFrame:
    return layers(spark, root, **kw).dim_date


def fact_transactions(spark, root, **kw) -> DataFrame:
    return layers(spark, root, **kw).fact_transactions


def fact_asset_prices(spark, root, **kw) -> DataFrame:
    return layers(spark, root, **kw).fact_asset_prices


def fact_fx_rates(spark, root, **kw) -> DataFrame:
    return layers(spark, root, **kw).fact_fx_rates


def daily_trade_flows(spark, root, **kw) -> DataFrame:
    return layers(spark, root, **kw).daily_trade_flows


def position_grid(spark, root, **kw) -> DataFrame:
    return layers(spark, root, **kw).position_grid


def rolling_positions(spark, root, **kw) -> DataFrame:
    return layers(spark, root, **kw).rolling_positions


def daily_snapshot(spark, root, **kw) -> DataFrame:
    return layers(spark, root, **kw).daily_snapshot


def daily_snapshot_base_parity(spark, root, **kw) -> DataFrame:
    return layers(spark, root, base_parity=True, **kw).daily_snapshot


# reports
def value_over_time(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.value_over_time(m.daily_snapshot, m.dim_date)


def top_bottom_performers(spark, root, k: int = 5, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.top_bottom_performers(m.closing_snapshot, m.dim_assets, m.as_of_id, k)


def asset_allocation(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.asset_allocation(m.closing_snapshot, m.dim_assets, m.as_of_id)


def return_attribution(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.return_attribution(m.closing_snapshot, m.as_of_id)


def holdings_as_of(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.holdings_as_of(m.closing_snapshot, m.dim_assets)


def value_by_currency(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.value_by_currency(m.daily_snapshot, m.snapshot_assets)


def value_by_exchange(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.value_by_exchange(m.daily_snapshot, m.dim_assets)


def allocation_by_exchange(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.allocation_by_exchange(m.closing_snapshot, m.dim_assets, m.as_of_id)


def month_end_values(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.month_end_values(reports.value_over_time(m.daily_snapshot, m.dim_date), m.dim_date)


def monthly_net_investment(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.monthly_net_investment(m.daily_trade_flows, m.dim_date)


def cash_flows_by_month(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return valuation.cash_flows_by_month(m.clean_transactions, m.snapshot_assets, m.rate_grid, m.bounds)


def value_change_daily(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    values = reports.value_over_time(m.daily_snapshot, m.dim_date)
    return reports.value_change_daily(values, m.daily_trade_flows, m.dim_date)


def approx_distinct_tickers_by_month(spark, root) -> DataFrame:
    return reports.approx_distinct_tickers_by_month(layers(spark, root).clean_transactions)


def position_value_quantiles(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return reports.position_value_quantiles(m.daily_snapshot, m.dim_date)


def realized_gains(spark, root, as_of=None) -> DataFrame:
    m = layers(spark, root, as_of=as_of)
    return gains.realized_gains(m.clean_transactions, m.clean_fx_rates, m.params.as_of, m.params.base)


def time_weighted_returns(spark, root, as_of=None, floor=DEFAULT_FLOOR) -> DataFrame:
    return quarantine.time_weighted_returns(RawTables.read(spark, root), Params(as_of=as_of, floor=floor))


def _without_bad_rows(spark, root, as_of, floor) -> Layers:
    """Layers over the raw rows that are not set aside, with the base currency at parity."""
    raw = RawTables.read(spark, root)
    params = resolve(raw, Params(as_of=as_of, floor=floor, base_parity=True))
    return Layers(quarantine.set_aside(raw, params)[0], params)


def money_weighted_returns(spark, root, as_of=None, floor=DEFAULT_FLOOR) -> DataFrame:
    m = _without_bad_rows(spark, root, as_of, floor)
    return money_weighted.money_weighted_returns(m.closing_snapshot, m.trade_flows, m.params.as_of)


def _weekly_returns(m: Layers) -> DataFrame:
    return price_signals.weekly_returns(m.snapshot_assets, m.clean_prices, m.rate_grid, m.bounds)


def portfolio_risk(spark, root, as_of=None, floor=DEFAULT_FLOOR) -> DataFrame:
    m = _without_bad_rows(spark, root, as_of, floor)
    return price_signals.portfolio_risk(m.closing_snapshot, _weekly_returns(m))


def assets_moving_together(spark, root, as_of=None, floor=DEFAULT_FLOOR) -> DataFrame:
    m = _without_bad_rows(spark, root, as_of, floor)
    return price_signals.assets_moving_together(_weekly_returns(m))


def quarantined_valuation(spark, root, out=None, as_of=None, floor=DEFAULT_FLOOR) -> DataFrame:
    """Position per ticker without the bad raw rows; those and the snapshot
    are written to ``out`` (default: a new folder in the shared work folder)."""
    return quarantine.quarantined_valuation(
        spark, RawTables.read(spark, root), out or fresh_dir(spark, "valuation"), Params(as_of=as_of, floor=floor))


def repaired_valuation(spark, root, out=None, as_of=None, floor=DEFAULT_FLOOR) -> DataFrame:
    """What repairs of raw rows change per asset; repairs and snapshot are
    written to ``out`` (default: a new folder in the shared work folder)."""
    return repair.repaired_valuation(
        spark, RawTables.read(spark, root), out or fresh_dir(spark, "repaired"), Params(as_of=as_of, floor=floor))


# diagnostics
def history_backfill_plan(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return backfill.history_backfill_plan(m.clean_transactions, m.dim_assets, m.clean_prices, m.clean_fx_rates,
                                          m.params.floor, m.params.as_of, m.params.base)


def orphan_trades(spark, root) -> DataFrame:
    m = layers(spark, root)
    return diagnostics.orphan_trades(m.clean_transactions, m.clean_metadata)


def orphan_ticker_matches(spark, root) -> DataFrame:
    m = layers(spark, root)
    return matching.orphan_ticker_matches(diagnostics.orphan_trades(m.clean_transactions, m.clean_metadata), m.clean_metadata)


def _good_trades(spark, root) -> DataFrame:
    """Cleaned ledger lines without those that validation sets aside."""
    return clean.clean_transactions(read_table(spark, root, "trade_ledger").filter(~bad_line()))


def cancelled_lines(spark, root) -> DataFrame:
    return matching.cancelled_lines(_good_trades(spark, root))


def mistyped_trades(spark, root) -> DataFrame:
    return price_signals.mistyped_trades(read_table(spark, root, "trade_ledger"), read_table(spark, root, "price_quotes"))


def price_outliers(spark, root) -> DataFrame:
    return price_signals.price_outliers(read_table(spark, root, "price_quotes"))


def currency_conflicts(spark, root, **kw) -> DataFrame:
    return diagnostics.currency_conflicts(layers(spark, root).dim_assets)


def duplicate_price_days(spark, root) -> DataFrame:
    return diagnostics.duplicate_price_days(layers(spark, root).clean_prices)


def never_priced_assets(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return diagnostics.never_priced_assets(m.dim_assets, m.clean_prices, m.clean_transactions, m.bounds)


def price_staleness(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return diagnostics.price_staleness(m.dim_assets, m.clean_prices, m.bounds, m.params.as_of)


def fx_rate_staleness(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return diagnostics.fx_rate_staleness(m.dim_assets, m.clean_fx_rates, m.bounds, m.params.as_of)


def fx_coverage_gaps(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return diagnostics.fx_coverage_gaps(
        m.clean_transactions, m.dim_assets, m.clean_fx_rates, m.bounds, m.params.base)


def ticker_variants(spark, root) -> DataFrame:
    return diagnostics.ticker_variants(read_table(spark, root, "trade_ledger"))


def repeated_ledger_lines(spark, root) -> DataFrame:
    return diagnostics.repeated_ledger_lines(read_table(spark, root, "trade_ledger"))


def late_arrivals(spark, root) -> DataFrame:
    return diagnostics.late_arrivals(read_table(spark, root, "trade_ledger"))


# data checks
def check_not_null(spark, root) -> DataFrame:
    return checks.raw_not_null(RawTables.read(spark, root))


def check_unique(spark, root, **kw) -> DataFrame:
    return checks.unique_values(layers(spark, root, **kw))


def check_relationship(spark, root, **kw) -> DataFrame:
    return checks.relationships(layers(spark, root, **kw))


def check_non_negative(spark, root) -> DataFrame:
    m = layers(spark, root)
    return quality.check_non_negative(m.clean_prices, m.clean_fx_rates, m.clean_transactions)


def check_net_position(spark, root) -> DataFrame:
    return quality.check_net_position(layers(spark, root).clean_transactions)


def check_unique_combination(spark, root, **kw) -> DataFrame:
    return checks.unique_combination(layers(spark, root).dim_assets)


def check_not_future(spark, root, **kw) -> DataFrame:
    m = layers(spark, root, **kw)
    return quality.check_not_future(m.fact_transactions, m.as_of_id)


def quality_report(spark, root, **kw) -> DataFrame:
    return checks.quality_report(layers(spark, root, **kw))


def activity_by_period(spark, root, out=None, as_of=None, floor=DEFAULT_FLOOR) -> DataFrame:
    """Activity over 1, 3 and 12 months. Monthly summaries are stored in
    ``out`` (default: a new folder in the shared work folder), and the answer is read from them."""
    m = layers(spark, root, as_of=as_of, floor=floor)
    trades = _good_trades(spark, root).filter(F.col("date").between(F.lit(m.params.floor), F.lit(m.params.as_of)))
    stored = store.replace_table(spark, activity.monthly_summaries(trades, m.clean_fx_rates, m.params.base), out or fresh_dir(spark, "activity"))
    return activity.activity_by_period(spark.read.schema(activity.SUMMARIES).parquet(stored), m.params.as_of)


# rebuilds and replays
def snapshot_restatement(spark, root, cutoff=None, **kw) -> DataFrame:
    """Rows restated by ledger rows loaded since ``cutoff`` (default: the
    start of as_of's year, UTC)."""
    from holdwise.plans import restatement

    m = layers(spark, root, **kw)
    cutoff = cutoff or f"{m.params.as_of.year}-01-01 00:00:00"
    return restatement.snapshot_restatement(m.raw, m.params, cutoff)


def materialize_layers(spark, root, marts_root=None, **kw) -> DataFrame:
    """Build, check and publish the marts from the raw tables in ``root``;
    the marts go to ``marts_root`` (default: a new folder in the shared
    work folder)."""
    from holdwise.plans import warehouse

    m = layers(spark, root, **kw)
    return warehouse.materialize_layers(spark, m.raw, marts_root or fresh_dir(spark, "marts"), m.params)


def history_replay(spark, root, out=None, floor=DEFAULT_FLOOR, years_per_chunk: int = 3) -> DataFrame:
    """Every nightly run's portfolio value as known that night; ``out``
    keeps progress so a stopped replay resumes after its last finished
    chunk of ``years_per_chunk`` years (default: a new folder)."""
    from holdwise.plans import replay

    return replay.history_replay(spark, RawTables.read(spark, root), out or fresh_dir(spark, "replay"),
                                 floor, years_per_chunk)
