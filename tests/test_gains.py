"""Realized gains, returns, missing history and valuation without bad rows,
against plain Python versions over small made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from holdwise import schemas
from holdwise.operators.backfill import history_backfill_plan

DAY = dt.date(2026, 1, 1)
TX = "date date, ticker string, trade_price double, currency_code string, amount double"


def day(n):
    return DAY + dt.timedelta(n)


def random_trades(seed, n=60):
    r = random.Random(seed)
    return [(day(r.randrange(25)), r.choice("AB"), float(r.randint(1, 9)), r.choice(["USD", "EUR"]),
             float(r.choice([-3, -2, -1, 1, 2, 4]))) for _ in range(n)]


def unit_by_unit(trades, rates):
    """Every single unit bought and sold, matched by its position."""
    out = {}
    for asset in {(t[1], t[3]) for t in trades}:
        sides = {1: [], -1: []}
        for sign, units in sides.items():
            days = defaultdict(lambda: [0, 0.0])
            for d, _, p, _, q in [t for t in trades if (t[1], t[3]) == asset and t[4] * sign > 0]:
                days[d][0] += int(abs(q))
                days[d][1] += abs(q) * p
            for d in sorted(days):
                known = [v for k, v in sorted(rates.items()) if k <= d]
                rate = 1.0 if asset[1] == "EUR" else (known[-1] if known else None)
                units += [(d, days[d][1] / days[d][0], rate)] * days[d][0]
        for k, (d, price, rate) in enumerate(sides[-1]):
            row = out.setdefault((*asset, d), [0, 0, 0.0, 0.0, 0.0, 0.0])
            row[0] += 1
            if k >= len(sides[1]):
                row[1] += 1
                continue
            _, cost, cost_rate = sides[1][k]
            row[2] += price
            row[3] += cost
            row[4] = None if rate is None or row[4] is None else row[4] + price / rate
            row[5] = None if cost_rate is None or row[5] is None else row[5] + cost / cost_rate
    return out


def test_missing_history_matches_day_by_day(spark):
    trades = [t for t in random_trades(3, 12)] + [(day(20), "C", 1.0, "GBP", None)]
    quotes = [(day(-9), "A", 1.0), (day(6), "A", 2.0), (day(7), "A", None), (day(30), "A", 2.0), (day(12), "B", 1.0)]
    rates = [(day(2), "USD", 1.0), (day(3), "USD", 1.0), (day(31), "USD", 1.0)]
    last = 40
    missing = set()
    for n in range(last + 1):
        for kind, codes, known in (("price", "ABC", quotes), ("rate", ["USD", "GBP"], rates)):
            for code in codes:
                if kind == "price":
                    needed = abs(sum(t[4] or 0 for t in trades if t[1] == code and t[0] <= day(n))) > 1e-6
                else:
                    needed = any(t[3] == code and t[0] <= day(n) for t in trades)
                if needed and not any(q[1] == code and q[2] and 0 <= (day(n) - q[0]).days <= 7 for q in known):
                    missing.add((kind, code, n))
    plan = history_backfill_plan(
        spark.createDataFrame(trades + [(day(1), "unknown", 1.0, "CHF", 1.0)], TX),
        spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string"),
        spark.createDataFrame(quotes, "date date, ticker string, price double"),
        spark.createDataFrame(rates, "date date, currency_code string, rate double"), DAY, day(last)).collect()
    covered = [(r.kind, r.code, (r.first_day - DAY).days + i) for r in plan for i in range(r.days)]
    assert len(covered) == len(set(covered)) and set(covered) == missing
    assert all((r.kind, r.code, (r.last_day - DAY).days + 1) not in missing for r in plan)
