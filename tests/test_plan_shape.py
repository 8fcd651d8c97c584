"""Plans stay inside the JVM, prune their scans, never form all pairs and
never funnel rows through an unpartitioned window."""

import re
from pathlib import Path

import pytest

from holdwise import jobs

READ_ONLY = [
    "ledger_scan", "price_payloads", "metadata_payloads", "fx_payloads", "payload_rejects", "catalog_diff",
    "active_tickers", "all_tickers", "active_currencies", "clean_transactions", "clean_prices",
    "clean_fx_rates", "clean_metadata", "dim_assets", "dim_date", "fact_transactions",
    "fact_asset_prices", "fact_fx_rates", "daily_trade_flows", "position_grid", "rolling_positions",
    "daily_snapshot", "daily_snapshot_base_parity", "value_over_time", "top_bottom_performers",
    "asset_allocation", "return_attribution", "holdings_as_of", "value_by_currency",
    "allocation_by_exchange", "month_end_values", "monthly_net_investment", "value_change_daily",
    "cash_flows_by_month",
    "approx_distinct_tickers_by_month", "position_value_quantiles", "orphan_trades",
    "currency_conflicts", "duplicate_price_days", "never_priced_assets", "price_staleness",
    "fx_rate_staleness", "fx_coverage_gaps", "ticker_variants", "repeated_ledger_lines",
    "late_arrivals", "check_not_null", "check_unique", "check_relationship", "check_non_negative",
    "check_net_position", "check_unique_combination", "check_not_future", "quality_report",
    "snapshot_restatement", "realized_gains", "history_backfill_plan", "quarantined_valuation", "repaired_valuation",
    "orphan_ticker_matches", "price_outliers", "mistyped_trades", "activity_by_period",
]
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
UNPARTITIONED_WINDOW = re.compile(r"\bWindow \[.*\], \[\], \[")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for banned in BANNED:
        assert banned not in plan, banned
    assert not UNPARTITIONED_WINDOW.search(plan)


def test_snapshot_scans_are_pruned(spark, data_dir):
    plan = plan_text(jobs.daily_snapshot(spark, f"{data_dir}/sf0.01", as_of="2026-06-30"))
    ledger_scans = [line for line in plan.splitlines() if "trade_ledger" in line and "ReadSchema" in line]
    assert ledger_scans and all("loaded_at" not in line for line in ledger_scans)
    assert "Window" in plan


@pytest.mark.parametrize("name", ["top_bottom_performers", "asset_allocation", "return_attribution",
                                  "holdings_as_of", "allocation_by_exchange"])
def test_one_day_reports_lay_no_asset_out_over_days(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001", as_of="2026-06-30"))
    # The only grid left is that of the cached rates, one row per currency and day.
    assert "asset_price" not in "".join(x for x in plan.splitlines() if "Generate" in x or "Window" in x)
    assert not [x for x in plan.splitlines() if "Generate" in x and "ticker_id" in x]


@pytest.mark.parametrize("name", ["daily_snapshot", "position_grid", "month_end_values", "fact_asset_prices"])
def test_days_are_laid_out_after_the_window(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001", as_of="2026-06-30"))
    # Plans are printed from the last step to the first.
    assert plan.index("Generate explode(sequence(") < plan.index("Window")


@pytest.mark.parametrize("name", ["clean_prices", "repeated_ledger_lines"])
def test_mostly_distinct_rows_are_shuffled_before_they_are_grouped(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_stored_prices_take_little_space(spark, data_dir, scratch):
    jobs.fact_asset_prices(spark, f"{data_dir}/sf0.001", as_of="2026-06-30").coalesce(1).write.parquet(f"{scratch}/prices")
    size = sum(f.stat().st_size for f in Path(scratch).rglob("*.parquet"))
    stored = spark.read.parquet(f"{scratch}/prices")
    assert stored.select("asset_price_id").distinct().count() == stored.count() > 0
    assert size < 20 * stored.count()


def test_stored_trades_take_little_space(spark, data_dir, scratch):
    for build in ("first", "second"):
        jobs.fact_transactions(spark, f"{data_dir}/sf0.001").coalesce(1).write.option("compression", "zstd").parquet(f"{scratch}/{build}")
    size = sum(f.stat().st_size for f in Path(scratch, "first").rglob("*.parquet"))
    stored = spark.read.parquet(f"{scratch}/first", f"{scratch}/second")
    assert stored.select("transaction_id").distinct().count() == stored.count() > 0
    assert size < 30 * stored.count() / 2
