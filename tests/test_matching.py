"""Ticker matches, cancelled lines and yearly returns against plain Python
versions over small made-up rows."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdwise.operators.matching import cancelled_lines, orphan_ticker_matches
from holdwise.operators.money_weighted import money_weighted_returns, with_annual_return

DAY = dt.date(2026, 1, 1)


def edits(a, b):
    """Fewest inserted, removed or replaced characters, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_orphan_matches_equal_comparing_all_tickers(spark):
    pick = random.Random(4)
    known = {"".join(pick.choices("ABÉ🙂", k=pick.randint(1, 5))) for _ in range(60)}
    typed = {"".join(pick.choices("abéÉ🙂A ", k=pick.randint(1, 6))) for _ in range(80)} | {" ", "\tab ", "ZZZZZZZZ"}
    orphans = spark.createDataFrame([(t, i) for i, t in enumerate(sorted(typed))], "ticker string, trades long")
    meta = spark.createDataFrame([(t, name) for t in known for name in "xy"] + [(None, "z")], "ticker string, asset_name string")
    expected = set()
    for i, ticker in enumerate(sorted(typed)):
        near = [(edits(ticker.strip().upper(), k), k) for k in known]
        fewest = min(near)[0]
        best = sorted(k for n, k in near if n == fewest) if fewest <= 1 else []
        expected.add((ticker, i, best[0] if best else None, fewest if best else None, len(best)))
    assert {tuple(r) for r in orphan_ticker_matches(orphans, meta).collect()} == expected
    assert len({r[3] for r in expected}) == 3


def paired(trades):
    """Line by line: the earliest purchase and sale left are a pair, or the earlier of them stays alone."""
    found = []
    for key in {(t[1].strip(), t[3], t[2], abs(t[4])) for t in trades if t[4]}:
        own = [t for t in trades if (t[1].strip(), t[3], t[2], abs(t[4])) == key]
        buys, sales = (sorted(t[0] for t in own if t[4] * sign > 0) for sign in (1, -1))
        while buys and sales:
            if abs((buys[0] - sales[0]).days) <= 7:
                found.append((key[0], key[1], key[2], key[3], buys.pop(0), sales.pop(0)))
            else:
                (buys if buys[0] < sales[0] else sales).pop(0)
    return Counter(found)


@pytest.mark.parametrize("seed, span", [(1, 20), (2, 60), (3, 300)])
def test_cancelled_lines_equal_matching_line_by_line(spark, seed, span):
    pick = random.Random(seed)
    trades = [(DAY + dt.timedelta(pick.randrange(span)), pick.choice(["A", "A ", "B"]), pick.choice([1.5, 2.0]), "EUR", float(pick.choice([-2, -1, 0, 1, 2])))
              for _ in range(250)] * 2
    frame = spark.createDataFrame(trades, "date date, ticker string, trade_price double, currency_code string, amount double")
    expected = paired(trades)
    assert sum(expected.values()) > 20
    assert Counter(tuple(r) for r in cancelled_lines(frame).collect()) == expected
    assert cancelled_lines(frame.filter("amount > 0")).isEmpty()


def nearest_rate(flows, value):
    """The solution nearest 0 on a fine grid of rates, each change of sign narrowed down."""
    def balance(growth):
        return sum((amount * growth**years for years, amount in flows), growth * 0) - value

    grid = np.concatenate([np.linspace(0.01, 1, 20_000), np.linspace(1, 11, 100_000)[1:]])
    values = balance(grid)
    found = list(grid[values == 0])
    for i in np.flatnonzero(values[1:] * values[:-1] < 0):
        low, high = grid[i], grid[i + 1]
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if (balance(middle) > 0) == (values[i] > 0) else (low, middle)
        found.append(low)
    return min(found, key=lambda g: (round(abs(g - 1), 9), g)) - 1 if found else None


def test_annual_return_equals_a_fine_search(spark):
    pick = random.Random(5)
    cases = [([(pick.uniform(0, 9), pick.choice([-1, 1, 1]) * pick.uniform(1, 100)) for _ in range(pick.randint(1, 12))], pick.uniform(-50, 300)) for _ in range(150)]
    # Doubled in a year; two solutions around 0; two solutions close together; no solution; nothing paid and nothing left.
    cases += [([(1.0, 100.0)], 200.0), ([(2.0, 100.0), (1.0, -200.0)], -99.0), ([(2.0, 100.0), (1.0, -240.0)], -143.99), ([(1.0, 100.0)], -5.0), ([], 0.0), ([], 1.0)]
    frame = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], "id int, flows array<struct<years:double,amount:double>>, market_value_base double")
    found = {r["id"]: r["annual_return"] for r in with_annual_return(frame).collect()}
    expected = [nearest_rate(*case) for case in cases]
    assert [found[i] for i in range(len(cases))] == [None if e is None else pytest.approx(e, abs=1e-7) for e in expected]
    assert None in expected[:150] and found[150] == pytest.approx(1.0) and found[154] == 0.0


def test_money_weighted_total_leaves_out_unknown_assets(spark):
    closing = spark.createDataFrame(
        [(1, 10.0, 100.0, 121.0, 12.1), (2, 5.0, 50.0, 0.0, None), (3, 1.0, 0.0, 7.0, 7.0), (4, 0.0, -30.0, 0.0, None), (5, 0.0, 0.0, 0.0, 3.0)],
        "ticker_id long, cumulative_amount double, cumulative_cost_base double, market_value_base double, asset_price double")
    flows = spark.createDataFrame(
        [(1, DAY, 100.0, 100.0), (2, DAY, 50.0, 50.0), (3, DAY, 9.0, None), (4, DAY, 100.0, 100.0), (4, DAY + dt.timedelta(365), -130.0, -130.0)],
        "ticker_id long, date date, daily_cost double, daily_cost_base double")
    found = {r["ticker_id"]: tuple(r)[1:] for r in money_weighted_returns(closing, flows, DAY + dt.timedelta(730)).collect()}
    assert found[1] == (100.0, 121.0, pytest.approx(0.1))
    assert found[2][2] is None and found[3][2] is None
    assert found[4][2] == pytest.approx(0.3) and found[5] == (0.0, 0.0, 0.0)
    # 200 g^2 - 130 g = 121 for the yearly growth g of assets 1, 4 and 5 together.
    assert found[None] == (70.0, 121.0, pytest.approx((130 + (130**2 + 800 * 121) ** 0.5) / 400 - 1))
    empty = money_weighted_returns(closing.filter(F.lit(False)), flows.filter(F.lit(False)), DAY).collect()
    assert [tuple(r) for r in empty] == [(None, 0.0, 0.0, 0.0)]
