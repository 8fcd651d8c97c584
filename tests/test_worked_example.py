import datetime as dt

import pytest

from holdwise.config import Params
from holdwise.functions.columns import asset_key
from holdwise.operators import reports, worklists
from holdwise.plans import checks
from holdwise.plans.layers import Layers
from tests import example



def build(spark, **kw):
    params = Params(as_of=example.AS_OF, **kw)
    return Layers(example.raw_tables(spark), params)


def snapshot_by_ticker(spark, m):
    ids = {r.ticker_id: r.ticker for r in m.dim_assets.collect()}
    out = {}
    for r in m.daily_snapshot.collect():
        out[(ids[r.ticker_id], r.date_id)] = r
    return out


def test_work_lists(spark):
    raw = example.raw_tables(spark).ledger
    assert sorted(r.ticker for r in worklists.active_tickers(raw).collect()) == ["BBB", "ZZZ", "aaa"]
    assert sorted(r.ticker for r in worklists.all_tickers(raw).collect()) == ["AAA", "BBB", "CCC", "ZZZ", "aaa"]
    assert sorted(r.currency_code for r in worklists.active_currencies(raw).collect()) == ["USD", "usd"]


def test_staging_and_dimensions(spark):
    m = build(spark)
    assert m.clean_transactions.count() == 6
    assert m.clean_prices.count() == 5
    rates = {(r.date.isoformat(), r.currency_code): r.rate for r in m.clean_fx_rates.collect()}
    assert len(rates) == 3 and rates[("2026-05-01", "USD")] == pytest.approx(1.25)
    meta = {r.ticker: r.exchange_code for r in m.clean_metadata.collect()}
    assert meta == {"AAA": "NYSE", "BBB": "XETRA", "CCC": "LSE"}
    assert sorted(r.ticker for r in m.dim_assets.collect()) == ["AAA", "BBB", "CCC"]
    days = [r.date_id for r in m.dim_date.orderBy("date_id").collect()]
    assert days == [20260501, 20260502, 20260503, 20260504, 20260505]
    first = m.dim_date.orderBy("date_id").first()
    assert (first.date_month_name, first.date_weekday) == ("May", "Friday")
    assert m.fact_transactions.count() == 5


def test_dense_facts(spark):
    m = build(spark)
    prices = m.fact_asset_prices.collect()
    assert len(prices) == 15 and sum(r.asset_price is None for r in prices) == 3
    rates = m.fact_fx_rates.collect()
    assert len(rates) == 15 and sum(r.currency_rate is None for r in rates) == 8
    assert len({r.asset_price_id for r in prices}) == 15
    assert len({r.currency_rate_id for r in rates}) == 15
    assert len({r.transaction_id for r in m.fact_transactions.collect()}) == 5


def test_asset_key_is_md5_prefix(spark):
    import hashlib

    row = spark.createDataFrame([("AAA",)], "t string").select(asset_key("t").alias("k")).first()
    assert row.k == int(hashlib.md5(b"AAA").hexdigest()[:15], 16)


EXPECTED = {
    # ticker, days: (Q, MV, MVb, C, Cb, MVocc)
    ("AAA", (1, 2, 3)): (10, 1000, 800, 1000, 800, 800),
    ("AAA", (4, 5)): (6, 750, 375, 520, 560, 807.6923076923),
    ("BBB", (1,)): (0, 0, 0, 0, 0, 0),
    ("BBB", (2, 3)): (2, 0, 0, 100, 0, 0),
    ("BBB", (4, 5)): (2, 110, 0, 100, 0, 0),
    ("CCC", (1, 2, 3)): (5, 50, 0, 50, 0, 0),
    ("CCC", (4, 5)): (0, 0, 0, -10, -120, 0),
}
MEASURES = ["cumulative_amount", "market_value", "market_value_base",
            "cumulative_cost", "cumulative_cost_base", "market_value_on_cost_currency"]


def test_daily_snapshot(spark):
    m = build(spark)
    snap = snapshot_by_ticker(spark, m)
    assert len(snap) == 15
    for (ticker, days), values in EXPECTED.items():
        for d in days:
            row = snap[(ticker, 20260500 + d)]
            assert [getattr(row, c) for c in MEASURES] == pytest.approx(list(values)), (ticker, d)


def test_base_parity(spark):
    m = build(spark, base_parity=True)
    snap = snapshot_by_ticker(spark, m)
    bbb = snap[("BBB", 20260505)]
    assert (bbb.market_value_base, bbb.cumulative_cost_base, bbb.market_value_on_cost_currency) == (110, 100, 110)
    assert snap[("AAA", 20260505)].market_value_base == 375


def test_reports(spark):
    m = build(spark)
    values = {r.date_id: r.market_value_base for r in reports.value_over_time(m.daily_snapshot, m.dim_date).collect()}
    assert values == {20260501: 800, 20260502: 800, 20260503: 800, 20260504: 375, 20260505: 375}
    top = reports.top_bottom_performers(m.daily_snapshot, m.dim_assets, m.as_of_id, 5).collect()
    top_side = [(r.ticker, r.earning) for r in sorted(top, key=lambda r: r.rank) if r.side == "top"]
    assert top_side == [("CCC", 120), ("BBB", 0), ("AAA", -185)]
    attr = {r.ticker_id: r for r in reports.return_attribution(m.daily_snapshot, m.as_of_id).collect()}
    aaa = attr[asset_key_of(spark, "AAA")]
    assert (aaa.asset_earning, aaa.fx_earning) == pytest.approx((247.692308, -432.692308))
    total = attr[None]
    assert total.asset_earning + total.fx_earning == pytest.approx(total.earning)
    alloc = reports.asset_allocation(m.daily_snapshot, m.dim_assets, m.as_of_id).collect()
    assert sum(r.share for r in alloc) == pytest.approx(1.0)


def asset_key_of(spark, ticker):
    return spark.createDataFrame([(ticker,)], "t string").select(asset_key("t").alias("k")).first().k


def test_quality_report_has_every_check(spark):
    m = build(spark)
    report = checks.quality_report(m).collect()
    assert len(report) == 81
    by_check = {}
    for r in report:
        by_check[r.check_name] = by_check.get(r.check_name, 0) + 1
    assert by_check == {"not_null": 59, "unique": 10, "relationships": 6, "non_negative": 3,
                        "net_position": 1, "unique_combination": 1, "not_future": 1}
    assert sum(r.failures for r in report) == 0


def test_empty_inputs_give_empty_calendar(spark):
    m = Layers(example.raw_tables(spark, ledger=[], prices=[], fx=[]), Params(as_of=example.AS_OF))
    assert m.bounds is None
    assert m.dim_date.count() == 0 and m.daily_snapshot.count() == 0


def test_as_of_before_first_date(spark):
    m = Layers(example.raw_tables(spark), Params(as_of="2026-04-01"))
    assert m.dim_date.count() == 0 and m.daily_snapshot.count() == 0


def test_default_as_of_is_day_before_last_load(spark):
    m = Layers(example.raw_tables(spark))
    assert m.params.as_of == dt.date(2026, 5, 5)


def test_default_as_of_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert Layers(example.raw_tables(spark)).params.as_of == dt.date(2026, 5, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cash_flows_split_buys_and_sales(spark):
    from holdwise.operators.valuation import cash_flows_by_month

    m = build(spark)
    rows = {r.ticker_id: r for r in cash_flows_by_month(
        m.clean_transactions, m.snapshot_assets, m.rate_grid, m.bounds).collect()}
    aaa = rows[asset_key_of(spark, "AAA")]
    assert (aaa.bought_cost, aaa.sold_proceeds) == (1000, 480)
    assert (aaa.bought_cost_base, aaa.sold_proceeds_base) == pytest.approx((800, 240))
    ccc = rows[asset_key_of(spark, "CCC")]
    assert (ccc.bought_cost, ccc.sold_proceeds, ccc.bought_cost_base, ccc.sold_proceeds_base) == (50, 60, 0, 120)


def test_quality_report_counts_planted_faults(spark):
    """One fault of each kind, made up for the test, on top of the clean rows."""
    at = example.LOADED
    ledger = example.LEDGER + [
        ("2026-05-04", "CCC", -1.0, "GBP", -3.0, at),  # negative price, and net short
        ("2026-05-09", "BBB", 50.0, "EUR", 1.0, at),   # after as_of, so not in the calendar
        ("2026-05-04", "BBB", None, "EUR", 1.0, at),
    ]
    prices = example.PRICES + [("2026-05-05", "AAA", -2.0), ("2026-05-05", None, 1.0)]
    catalog = example.CATALOG + [("bbb", "Beta SE", "XETRA"), ("CCC", "Gamma", "LSE")]
    raw = example.raw_tables(spark, ledger=ledger, prices=prices, fx=example.FX + [("2026-05-05", "USD", -1.0)], catalog=catalog)
    report = checks.quality_report(Layers(raw, Params(as_of=example.AS_OF))).collect()
    faults = {(r.table_name, r.check_name, r.column_name): r.failures for r in report if r.failures and r.check_name != "not_null"}
    assert faults == {
        ("asset_catalog", "unique", "tickers"): 2, ("asset_catalog", "unique", "asset_name"): 2,
        ("clean_metadata", "unique", "ticker"): 2, ("dim_assets", "unique", "ticker_id"): 2,
        ("clean_prices", "non_negative", "price"): 1, ("clean_fx_rates", "non_negative", "rate"): 1,
        ("clean_transactions", "non_negative", "trade_price"): 1, ("clean_transactions", "net_position", None): 1,
        ("fact_transactions", "not_future", "date_id"): 1, ("fact_transactions", "relationships", "date_id"): 1,
    }
    nulls = {(r.table_name, r.column_name): r.failures for r in report if r.failures and r.check_name == "not_null"}
    assert nulls[("trade_ledger", "trade_price")] == nulls[("clean_transactions", "trade_price")] == 1
    assert nulls[("price_quotes", "tickers")] == nulls[("clean_prices", "ticker")] == 1
