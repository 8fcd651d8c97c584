"""Invariants of the valuation on the generated tables."""

import pytest
from pyspark.sql import functions as F

from holdwise.config import Params
from holdwise.operators import reports
from holdwise.operators import timeseries as ts
from holdwise.plans.layers import Layers
from holdwise.sources.tables import RawTables


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Layers(RawTables.read(spark, f"{data_dir}/sf0.01"), Params(as_of="2026-06-30"))


def test_grid_is_assets_times_days(layers):
    assert layers.daily_snapshot.count() == layers.snapshot_assets.count() * ts.day_count(layers.bounds)


def test_final_quantity_is_net_traded_quantity(layers):
    last = layers.daily_snapshot.filter(F.col("date_id") == layers.as_of_id).select("ticker_id", "cumulative_amount")
    traded = (
        layers.clean_transactions.filter(ts.in_calendar("date", layers.bounds))
        .join(layers.snapshot_assets, "ticker")
        .groupBy("ticker_id").agg(F.sum("amount").alias("net"))
    )
    rows = last.join(traded, "ticker_id", "left").collect()
    for r in rows:
        assert r.cumulative_amount == pytest.approx(r.net or 0.0, abs=1e-6)


def test_attribution_adds_up(layers):
    for r in reports.return_attribution(layers.daily_snapshot, layers.as_of_id).collect():
        assert r.asset_earning + r.fx_earning == pytest.approx(r.earning, rel=1e-9, abs=1e-6)


def test_values_are_cumulative_not_summed_over_days(layers):
    values = reports.value_over_time(layers.daily_snapshot, layers.dim_date)
    last = values.filter(F.col("date_id") == layers.as_of_id).first().market_value_base
    direct = layers.daily_snapshot.filter(F.col("date_id") == layers.as_of_id).agg(
        F.sum("market_value_base")).first()[0]
    assert last == pytest.approx(direct)
