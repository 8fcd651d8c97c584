"""Marts kept by year and activity answered from monthly summaries."""

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from holdwise.plans import activity


def rows_by_year(frame, columns):
    found = defaultdict(list)
    for row in frame.select("date_id", *columns).collect():
        found[row["date_id"] // 10_000].append(tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in row))
    return {year: sorted(rows, key=repr) for year, rows in found.items()}


def files(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")}


@pytest.mark.parametrize("tickers", [5, 3000])
def test_periods_from_summaries_match_all_trades(spark, tickers):
    pick = random.Random(8)
    first = dt.date(2025, 1, 1)
    trades = [(first + dt.timedelta(pick.choice([pick.randrange(60), pick.randrange(300, 500)])), f"T{pick.randrange(tickers)}", pick.uniform(1, 9),
               pick.choice(["USD", "EUR", "XXX"]), float(pick.choice([-2, 1, 3]))) for _ in range(20_000)]
    trades.append((dt.date(2024, 6, 5), "OLD", 5.0, "USD", 1.0))
    frame = spark.createDataFrame(trades, "date date, ticker string, trade_price double, currency_code string, amount double")
    fx = spark.createDataFrame([(first, "USD", 2.0), (first + dt.timedelta(30), "USD", None), (first + dt.timedelta(31), "USD", 4.0)], "date date, currency_code string, rate double")
    summaries = activity.monthly_summaries(frame, fx)
    found = {(r["date_year"], r["date_month"], r["span_months"]): r for r in activity.activity_by_period(summaries, dt.date(2026, 5, 31)).collect()}
    months, expected = defaultdict(list), {}
    for date, ticker, price, currency, amount in trades:
        rate = 1.0 if currency == "EUR" else None if currency == "XXX" or date < first else 2.0 if date < first + dt.timedelta(31) else 4.0
        months[date.year * 12 + date.month - 1].append((ticker, None if rate is None else abs(price * amount) / rate))
    for month in range(min(months), 2026 * 12 + 5):
        for span in (1, 3, 12):
            if held := [t for m in range(month - span + 1, month + 1) for t in months.get(m, ())]:
                expected[month // 12, month % 12 + 1, span] = held
    assert found.keys() == expected.keys()
    for key, held in expected.items():
        distinct, sizes = len({t for t, _ in held}), sorted(s for _, s in held if s is not None)
        assert found[key]["trades"] == len(held)
        assert abs(found[key]["distinct_tickers"] - distinct) <= max(1, 0.05 * distinct)
        if not sizes:
            assert found[key]["median_size"] is None
            continue
        rank = min(range(len(sizes)), key=lambda i: abs(sizes[i] - found[key]["median_size"]))
        assert sizes[rank] == pytest.approx(found[key]["median_size"])
        assert abs(rank - (len(sizes) - 1) // 2) <= max(1, 0.01 * len(sizes))
