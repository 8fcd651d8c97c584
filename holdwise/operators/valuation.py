"""Daily valuation: trade flows, the position grid, running totals and the
snapshot.

For one asset on day t, with filled price P(t), filled rate R(t) and trades
of quantity q at price p on calendar days d <= t:

    cumulative_amount              Q  = sum q
    cumulative_cost                C  = sum p*q         (net cash flow; sales subtract)
    cumulative_cost_base           Cb = sum p*q / R(d)  (a trade with NULL R(d) adds 0)
    market_value                   MV = Q*P(t)          (0 if P(t) is NULL)
    market_value_base                 = Q*P(t) / R(t)   (0 if P(t) or R(t) is NULL)
    market_value_on_cost_currency     = MV * (Cb / C)   (0 if C = 0)

Plan shape: trades are reduced to asset-days before anything else (map-side
partial aggregation, so a hot asset costs one row per day); the rate grid is
small (currencies x days) and broadcast; prices and flows meet in a single
shuffle on ``ticker_id`` and one window pass, and only then are assets laid out
over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.columns import asset_key, date_key, per_rate
from holdwise.operators import timeseries as ts
from holdwise.operators.star import asset_quotes, latest_price
from holdwise.schemas import SNAPSHOT_MEASURES

FLOWS = ["daily_amount", "daily_cost", "daily_cost_base"]


def daily_trade_flows(tx: DataFrame, assets: DataFrame, rates: DataFrame, bounds) -> DataFrame:
    """Per (date_id, ticker_id) with a calendar-dated trade (``date`` kept
    alongside the key): summed amount,
    price*amount, and price*amount / that day's filled rate. NULL terms are
    skipped; a sum without terms is NULL.

    tx: staged trades; assets: snapshot assets (ticker_id, ticker,
    currency_code), each traded in one currency; rates: filled rate grid
    (date_id, currency_code, currency_rate). Trades become asset-days before
    they meet a rate, so no single trade is shuffled for one."""
    days = tx.filter(ts.in_calendar("date", bounds)).groupBy("date", "ticker").agg(
        F.sum("amount").alias("daily_amount"),
        F.sum(F.col("trade_price") * F.col("amount")).alias("daily_cost"),
    )
    return (
        days.join(assets.select("ticker", "currency_code"), "ticker")
        .withColumn("date_id", date_key("date"))
        .join(rates, ["date_id", "currency_code"], "left")
        .select("date_id", "date", asset_key("ticker").alias("ticker_id"), "daily_amount", "daily_cost",
                per_rate("daily_cost", "currency_rate").alias("daily_cost_base"))
    )


def position_stretches(assets: DataFrame, prices: DataFrame, flows: DataFrame, bounds,
                       sums: list[str] = FLOWS) -> DataFrame:
    """Stretches of days with the same filled price and running totals of the
    ``sums`` columns, and the flows of their first day, from one shuffle on
    ticker_id and one window sort."""
    price_obs = asset_quotes(assets, prices, bounds)
    flow_obs = flows.select("ticker_id", "date", *sums)
    zero = F.lit(0.0)

    def columns(upto, same_day):
        return [
            latest_price(upto).alias("asset_price"),
            *[F.coalesce(F.sum(c).over(same_day), zero).alias(c) for c in sums],
            *[F.coalesce(F.sum(c).over(upto), zero).alias(c.replace("daily", "cumulative")) for c in sums],
        ]

    return ts.stretches(assets.select("ticker_id", "currency_code"), "ticker_id",
                        price_obs.unionByName(flow_obs, allowMissingColumns=True), bounds, columns, carry=["currency_code"])


def _position_rows(assets: DataFrame, prices: DataFrame, flows: DataFrame, bounds,
                   sums: list[str] = FLOWS) -> DataFrame:
    """One row per asset and calendar day with its flows, filled price and running totals."""
    return ts.each_day(position_stretches(assets, prices, flows, bounds, sums), first_day_only=sums)


def position_grid(assets: DataFrame, prices: DataFrame, flows: DataFrame, bounds) -> DataFrame:
    """Dense asset-day grid with the filled price, the asset currency and
    that day's flows (0 where there are none)."""
    return _position_rows(assets, prices, flows, bounds).select(
        "date_id", "ticker_id", "currency_code", "asset_price", *FLOWS)


def _measures(prefix: str = "") -> list:
    """The snapshot's measures from running totals, filled price and rate."""
    q, c, cb = (F.col(f"{prefix}cumulative_{total}") for total in ("amount", "cost", "cost_base"))
    value = q * F.col("asset_price")
    columns = {
        "cumulative_amount": q, "market_value": value, "market_value_base": per_rate(value, "currency_rate"),
        "cumulative_cost": c, "cumulative_cost_base": cb, "market_value_on_cost_currency": value * F.try_divide(cb, c),
    }
    # Adding 0 turns -0 into 0.
    return [(F.coalesce(columns[name], F.lit(0.0)) + F.lit(0.0)).alias(prefix + name) for name in SNAPSHOT_MEASURES]


def _valued(rows: DataFrame, rates: DataFrame, *more) -> DataFrame:
    """Position rows marked to market, with further columns kept."""
    return rows.join(rates, ["date_id", "currency_code"], "left").select("date_id", "ticker_id", *_measures(), *more)


def rolling_positions(assets, prices, flows, rates, bounds) -> DataFrame:
    """Running quantity and costs, marked to market in local and base currency."""
    return daily_snapshot(assets, prices, flows, rates, bounds).drop("market_value_on_cost_currency")


def daily_snapshot(assets, prices, flows, rates, bounds) -> DataFrame:
    """Rolling positions plus the market value at the blended acquisition rate."""
    return _valued(_position_rows(assets, prices, flows, bounds), rates)


def snapshot_with_earlier(assets, prices, flows, earlier, rates, bounds) -> DataFrame:
    """The snapshot, and in columns named ``before_...`` what it would be with
    only the ``earlier`` flows, from one grid and one window pass."""
    before = [f"before_{c}" for c in FLOWS]
    both = flows.unionByName(
        earlier.select("ticker_id", "date", *[F.col(c).alias(b) for c, b in zip(FLOWS, before)]), allowMissingColumns=True)
    return _valued(_position_rows(assets, prices, both, bounds, FLOWS + before), rates, *_measures("before_"))


def closing_snapshot(assets, prices, flows, rates, bounds) -> DataFrame:
    """The last calendar day of ``daily_snapshot``, with ``asset_price``.

    Flows are summed and the latest price is picked per asset, so the cost
    follows the number of observations and no asset is laid out over days."""
    last = date_key(F.lit(bounds[1] if bounds else None).cast("date"))
    latest = prices.filter(F.col("price").isNotNull() & ts.in_calendar("date", bounds)).groupBy("ticker").agg(
        F.max(F.struct("date", "price"))["price"].alias("asset_price"))
    totals = flows.groupBy("ticker_id").agg(*[F.sum(c).alias(c) for c in FLOWS])
    rows = (
        assets.filter(F.lit(bounds is not None))
        .join(latest, "ticker", "left").join(totals, "ticker_id", "left")
        .select(last.alias("date_id"), "ticker_id", "currency_code", "asset_price",
                *[F.coalesce(c, F.lit(0.0)).alias(c.replace("daily", "cumulative")) for c in FLOWS])
    )
    return _valued(rows, rates, "asset_price")


def daily_gains(assets, prices, flows, rates, bounds) -> DataFrame:
    """Per calendar day over all assets: ``market_value_base``, its value on
    the previous day, and the ``gain``: the change in value less the money
    paid in, of assets that had a price and a rate on the previous day."""
    by_day = Window.partitionBy("ticker_id").orderBy("date_id")
    value, cost = F.col("market_value_base"), F.col("cumulative_cost_base")
    known = F.lag(F.col("asset_price").isNotNull() & F.col("currency_rate").isNotNull()).over(by_day)
    before = F.lag(value).over(by_day)
    return (
        _valued(_position_rows(assets, prices, flows, bounds), rates, "asset_price", "currency_rate")
        .select("date_id", "market_value_base", before.alias("before"),
                F.when(known, value - before - (cost - F.lag(cost).over(by_day))).alias("gain"))
        .groupBy("date_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("market_value_base", "before", "gain")])
    )


def cash_flows_by_month(tx: DataFrame, assets: DataFrame, rates: DataFrame, bounds) -> DataFrame:
    """Per asset and calendar month: money put in by buys and taken out by
    sales, in local currency and converted at each trade day's rate, kept
    apart instead of netted (the snapshot's cost is their difference).
    Trades with a NULL rate add nothing in base currency."""
    trades = (
        tx.filter(ts.in_calendar("date", bounds))
        .join(assets.select("ticker"), "ticker", "left_semi")
        .withColumn("date_id", date_key("date"))
        .join(rates, ["date_id", "currency_code"], "left")
        .withColumn("cost", F.col("trade_price") * F.col("amount"))
        .withColumn("cost_base", per_rate("cost", "currency_rate"))
    )
    buy, sell = F.col("amount") > 0, F.col("amount") < 0
    zero = F.lit(0.0)
    return (
        trades.groupBy(F.year("date").cast("long").alias("date_year"),
                       F.month("date").cast("long").alias("date_month"), "ticker")
        .agg(
            F.sum(F.when(buy, F.col("cost"))).alias("bought_cost"),
            F.sum(F.when(sell, -F.col("cost"))).alias("sold_proceeds"),
            F.sum(F.when(buy, F.col("cost_base"))).alias("bought_cost_base"),
            F.sum(F.when(sell, -F.col("cost_base"))).alias("sold_proceeds_base"),
        )
        .select(
            "date_year", "date_month", asset_key("ticker").alias("ticker_id"),
            *[F.coalesce(c, zero).alias(c) for c in
              ("bought_cost", "sold_proceeds", "bought_cost_base", "sold_proceeds_base")],
        )
    )
