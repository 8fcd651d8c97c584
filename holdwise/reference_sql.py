"""Reference SQL for the queries, as plain statements over the raw tables.

Each step's SQL lives in a ``.sql`` file beside the operator that computes
it and may read earlier steps by name. ``render`` joins a step and the steps
it reads into one ``WITH`` statement, so the same numbers can be computed by
an independent SQL engine (the tests use DuckDB) over the same tables.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_HERE = Path(__file__).parent

# step -> (folder, steps it reads)
STEPS: dict[str, tuple[str, list[str]]] = {
    "clean_transactions": ("operators", []),
    "clean_prices": ("operators", []),
    "clean_fx_rates": ("operators", []),
    "clean_metadata": ("operators", []),
    "active_tickers": ("operators", []),
    "all_tickers": ("operators", []),
    "active_currencies": ("operators", []),
    "calendar_bounds": ("operators", ["clean_transactions", "clean_prices", "clean_fx_rates"]),
    "dim_date": ("operators", ["calendar_bounds"]),
    "dim_assets": ("operators", ["clean_transactions", "clean_metadata"]),
    "snapshot_assets": ("operators", ["dim_assets"]),
    "fact_transactions": ("operators", ["clean_transactions", "dim_assets"]),
    "fact_asset_prices": ("operators", ["dim_date", "dim_assets", "clean_prices"]),
    "fact_fx_rates": ("operators", ["dim_date", "dim_assets", "clean_fx_rates"]),
    "parity_rates": ("operators", ["fact_fx_rates"]),
    "daily_trade_flows": ("operators", ["fact_transactions", "snapshot_assets", "dim_date", "$rates"]),
    "position_grid": ("operators", ["dim_date", "snapshot_assets", "fact_asset_prices", "daily_trade_flows"]),
    "rolling_positions": ("operators", ["position_grid", "$rates"]),
    "daily_snapshot": ("operators", ["rolling_positions"]),
    "value_over_time": ("operators", ["dim_date", "daily_snapshot"]),
    "cash_flows_by_month": ("operators", ["fact_transactions", "snapshot_assets", "dim_date", "$rates"]),
    "top_bottom_performers": ("operators", ["daily_snapshot", "dim_assets"]),
    "asset_allocation": ("operators", ["daily_snapshot", "dim_assets"]),
    "return_attribution": ("operators", ["daily_snapshot"]),
    "holdings_as_of": ("operators", ["daily_snapshot", "dim_assets", "fact_asset_prices"]),
    "value_by_currency": ("operators", ["daily_snapshot", "snapshot_assets"]),
    "value_by_exchange": ("operators", ["daily_snapshot", "dim_assets"]),
    "allocation_by_exchange": ("operators", ["daily_snapshot", "dim_assets"]),
    "month_end_values": ("operators", ["dim_date", "value_over_time"]),
    "monthly_net_investment": ("operators", ["dim_date", "daily_trade_flows"]),
    "value_change_daily": ("operators", ["value_over_time", "daily_trade_flows"]),
    "orphan_trades": ("operators", ["clean_transactions", "clean_metadata"]),
    "currency_conflicts": ("operators", ["dim_assets"]),
    "duplicate_price_days": ("operators", ["clean_prices"]),
    "never_priced_assets": ("operators", ["dim_assets", "clean_transactions", "fact_asset_prices"]),
    "price_staleness": ("operators", ["dim_assets", "clean_prices", "calendar_bounds"]),
    "fx_rate_staleness": ("operators", ["dim_assets", "clean_fx_rates", "calendar_bounds"]),
    "fx_coverage_gaps": ("operators", ["fact_fx_rates", "dim_assets", "fact_transactions", "dim_date"]),
    "ticker_variants": ("operators", []),
    "repeated_ledger_lines": ("operators", []),
    "late_arrivals": ("operators", []),
    "check_not_null": ("plans", []),
    "check_unique": ("plans", ["clean_metadata", "dim_assets", "dim_date"]),
    "check_relationship": ("plans", ["fact_transactions", "fact_asset_prices", "fact_fx_rates", "dim_date", "dim_assets"]),
    "check_non_negative": ("plans", ["clean_prices", "clean_fx_rates", "clean_transactions"]),
    "check_net_position": ("plans", ["clean_transactions"]),
    "check_unique_combination": ("plans", ["dim_assets"]),
    "check_not_future": ("plans", ["fact_transactions"]),
    "price_payloads": ("sources", []),
    "metadata_payloads": ("sources", []),
    "fx_payloads": ("sources", []),
    "payload_rejects": ("sources", []),
    "catalog_diff": ("sources", ["metadata_payloads"]),
    "ledger_scan": ("sources", []),
    "quality_report": ("plans", [
        "clean_metadata", "clean_prices", "clean_fx_rates", "clean_transactions", "fact_transactions",
        "fact_fx_rates", "fact_asset_prices", "dim_assets", "dim_date", "daily_snapshot",
        "check_net_position", "check_unique_combination", "check_not_future"]),
    "materialize_layers": ("plans", [
        "dim_assets", "dim_date", "fact_transactions", "fact_asset_prices", "fact_fx_rates",
        "daily_snapshot", "quality_report", "duplicate_price_days"]),
}


def register(name: str, folder: str, reads: list[str]) -> None:
    STEPS[name] = (folder, reads)


def _text(name: str) -> str:
    folder, _ = STEPS[name]
    return (_HERE / folder / f"{name}.sql").read_text().strip().rstrip(";")


def render(name: str, as_of: str = "2026-06-30", floor: str = "2000-01-01",
           base: str = "EUR", base_parity: bool = False) -> str:
    """One statement computing step ``name`` from the raw tables."""
    values = {"as_of": as_of, "floor": floor, "base": base,
              "rates": "parity_rates" if base_parity else "fact_fx_rates"}
    order: list[str] = []

    def visit(step: str) -> None:
        if step.startswith("$"):
            step = values[step[1:]]
        if step in order:
            return
        for dep in STEPS[step][1]:
            visit(dep)
        order.append(step)

    visit(name)
    body = {s: Template(_text(s)).safe_substitute(values) for s in order}
    if len(order) == 1:
        return body[name]
    ctes = ",\n".join(f"{s} AS (\n{body[s]}\n)" for s in order[:-1])
    return f"WITH {ctes}\n{body[name]}"
