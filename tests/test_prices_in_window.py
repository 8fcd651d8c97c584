"""Filled prices come from one window over all quotes. All rows are made up for the tests."""

import datetime as dt

import pytest

from holdwise import jobs
from holdwise.operators import star
from tests.test_plan_shape import plan_text

DAY = dt.date(2026, 1, 1)


@pytest.mark.parametrize("name", ["daily_snapshot", "fact_asset_prices"])
def test_quotes_are_not_grouped_before_they_are_filled(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001", as_of="2026-06-30"))
    assert "Window" in plan
    assert not [line for line in plan.splitlines() if "HashAggregate" in line and "price#" in line and "trade_price" not in line]


def test_the_largest_price_of_the_latest_day_is_carried_on(spark):
    assets = spark.createDataFrame([(1, "A"), (1, "A"), (2, "B")], "ticker_id long, ticker string")
    quotes = [(0, 5.0), (2, 3.0), (2, 4.0), (2, 4.0), (2, 1.0), (3, None), (9, 8.0)]
    prices = spark.createDataFrame([(DAY + dt.timedelta(day), "A", price) for day, price in quotes], "date date, ticker string, price double")
    rows = star.fact_asset_prices(assets, prices, (DAY, DAY + dt.timedelta(4))).collect()
    assert sorted((r.ticker_id, r.date_id - 20260101, r.asset_price) for r in rows if r.ticker_id == 1) == [
        (1, day, price) for day, price in enumerate([5.0, 5.0, 4.0, 4.0, 4.0]) for _ in range(2)]
    assert [r.asset_price for r in rows if r.ticker_id == 2] == [None] * 5
