import pytest
from pyspark.sql import functions as F

from holdwise.config import Params
from holdwise.operators import diagnostics, quality
from holdwise.plans import checks
from holdwise.plans.layers import Layers
from tests import example


def layers(spark, **tables):
    return Layers(example.raw_tables(spark, **tables), Params(as_of=example.AS_OF))


def snap(m, ticker):
    ids = {r.ticker: r.ticker_id for r in m.dim_assets.collect()}
    return {r.date_id: r for r in m.daily_snapshot.filter(F.col("ticker_id") == ids[ticker]).collect()}


def test_second_price_on_a_day_is_reported_and_largest_is_used(spark):
    m = layers(spark, prices=example.PRICES + [("2026-05-04T00:00:00.000Z", "AAA", 126.0)])
    dups = diagnostics.duplicate_price_days(m.clean_prices).collect()
    assert len(dups) == 1 and dups[0].prices == [125.0, 126.0] and dups[0].rows == 2
    assert snap(m, "AAA")[20260505].market_value == pytest.approx(6 * 126.0)
    assert m.daily_snapshot.count() == 15


def test_second_currency_fails_key_uniqueness_and_leaves_snapshot(spark):
    ledger = example.LEDGER + [("2026-05-01", "AAA", 1.0, "GBP", 1.0, example.LOADED)]
    m = layers(spark, ledger=ledger)
    failing = checks.unique_values(m).filter(F.col("table_name") == "dim_assets").collect()
    assert len(failing) == 1 and failing[0].occurrences == 2
    assert checks.unique_combination(m.dim_assets).count() == 0
    conflicts = diagnostics.currency_conflicts(m.dim_assets).collect()
    assert conflicts[0].currencies == ["GBP", "USD"]
    assert m.daily_snapshot.count() == 10


def test_trade_after_as_of_is_reported_not_valued(spark):
    ledger = example.LEDGER + [("2026-05-06", "AAA", 1.0, "USD", 1.0, example.LOADED)]
    m = layers(spark, ledger=ledger)
    assert quality.check_not_future(m.fact_transactions, m.as_of_id).count() == 1
    orphans = checks.relationships(m).filter(F.col("column_name") == "date_id").collect()
    assert [(r.table_name, r.value, r.failures) for r in orphans] == [("fact_transactions", "20260506", 1)]
    assert snap(m, "AAA")[20260505].cumulative_amount == 6


def test_net_short(spark):
    ledger = example.LEDGER + [("2026-05-05", "AAA", 1.0, "USD", -7.0, example.LOADED)]
    rows = quality.check_net_position(layers(spark, ledger=ledger).clean_transactions).collect()
    assert [(r.ticker, r.net_amount) for r in rows] == [("AAA", -1.0)]


def test_negative_rate_is_reported(spark):
    fx = [r if r[2] != 2.0 else ("2026-05-04", "USD", -1.0) for r in example.FX]
    rows = quality.check_non_negative(*[getattr(layers(spark, fx=fx), n) for n in
                                        ("clean_prices", "clean_fx_rates", "clean_transactions")]).collect()
    assert [(r.table_name, r.value) for r in rows] == [("clean_fx_rates", -1.0)]


def test_zero_rate_fails_the_job(spark):
    fx = [r if r[1] != "GBP" else ("2026-05-04", "GBP", 0.0) for r in example.FX]
    with pytest.raises(Exception, match="(?i)divide|zero"):
        layers(spark, fx=fx).daily_snapshot.collect()


def test_repeated_lines_are_separate_trades(spark):
    m = layers(spark, ledger=example.LEDGER + [example.LEDGER[0]])
    assert snap(m, "AAA")[20260501].cumulative_amount == 20
    assert diagnostics.repeated_ledger_lines(example.raw_tables(spark, ledger=example.LEDGER + [example.LEDGER[0]]).ledger).count() == 1


def test_repeated_rate_counts_in_average(spark):
    m = layers(spark, fx=example.FX + [("2026-05-01", "USD", 1.5)])
    rate = m.clean_fx_rates.filter("currency_code = 'USD' AND date = DATE'2026-05-01'").first().rate
    assert rate == pytest.approx(4 / 3)


@pytest.mark.parametrize("text", ["2026", "2026-02-30"])
def test_unreadable_trade_date_fails(spark, text):
    ledger = example.LEDGER + [(text, "AAA", 1.0, "USD", 1.0, example.LOADED)]
    with pytest.raises(Exception):
        layers(spark, ledger=ledger).clean_transactions.collect()


def test_padded_ledger_ticker_is_an_orphan(spark):
    ledger = example.LEDGER + [("2026-05-01", " BBB", 1.0, "EUR", 1.0, example.LOADED)]
    m = layers(spark, ledger=ledger)
    orphans = sorted(r.ticker for r in diagnostics.orphan_trades(m.clean_transactions, m.clean_metadata).collect())
    assert orphans == [" BBB", "ZZZ"]
    variants = diagnostics.ticker_variants(example.raw_tables(spark, ledger=ledger).ledger).collect()
    assert {r.ticker: r.spellings for r in variants} == {"AAA": ["AAA", "aaa"], "BBB": [" BBB", "BBB"]}


def test_result_does_not_depend_on_partitioning(spark):
    raw = example.raw_tables(spark)
    shuffled = type(raw)(ledger=raw.ledger.repartition(5), prices=raw.prices.repartition(3),
                         fx=raw.fx.repartition(2), catalog=raw.catalog)
    a = sorted(Layers(raw, Params(as_of=example.AS_OF)).daily_snapshot.collect())
    b = sorted(Layers(shuffled, Params(as_of=example.AS_OF)).daily_snapshot.collect())
    assert a == b


def test_failures_do_not_depend_on_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        fx = [r if r[1] != "GBP" else ("2026-05-04", "GBP", 0.0) for r in example.FX]
        with pytest.raises(Exception, match="(?i)zero"):
            layers(spark, fx=fx).daily_snapshot.collect()
        ledger = example.LEDGER + [("2026-02-30", "AAA", 1.0, "USD", 1.0, example.LOADED)]
        with pytest.raises(Exception, match="(?i)date"):
            layers(spark, ledger=ledger).clean_transactions.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
