"""Portfolio reports over the daily snapshot.

Snapshot values are positions at a day, already cumulative: they are summed
across assets within a day, never across days. Reports on one day take that
day's rows alone (``valuation.closing_snapshot``) or prune a whole snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.config import RESIDUE
from holdwise.functions.columns import date_key, strip_ws


def _earning():
    return F.col("market_value_base") - F.col("cumulative_cost_base")


def _on_day(snapshot: DataFrame, date_id: int) -> DataFrame:
    return snapshot.filter(F.col("date_id") == F.lit(date_id))


def value_over_time(snapshot: DataFrame, calendar: DataFrame) -> DataFrame:
    """Total base-currency value and cost per calendar day (0 on a day
    without assets)."""
    totals = snapshot.groupBy("date_id").agg(
        F.sum("market_value_base").alias("market_value_base"),
        F.sum("cumulative_cost_base").alias("cumulative_cost_base"),
    )
    return calendar.select("date_id").join(totals, "date_id", "left").select(
        "date_id",
        F.coalesce("market_value_base", F.lit(0.0)).alias("market_value_base"),
        F.coalesce("cumulative_cost_base", F.lit(0.0)).alias("cumulative_cost_base"),
    )


def top_bottom_performers(snapshot: DataFrame, assets: DataFrame, date_id: int, k: int = 5) -> DataFrame:
    """The k highest and k lowest earners in base currency on one day;
    ties break by ticker. Each side is an ordered limit, which Spark runs as
    a per-partition top-k followed by a merge of k rows per partition."""
    day = _on_day(snapshot, date_id).join(
        assets.select("ticker_id", "ticker").dropDuplicates(["ticker_id"]), "ticker_id"
    ).select("ticker_id", "ticker", _earning().alias("earning"))
    sides = []
    for side, order in (("top", F.col("earning").desc()), ("bottom", F.col("earning").asc())):
        best = day.orderBy(order, F.col("ticker").asc()).limit(k)
        rank = F.row_number().over(Window.partitionBy("side").orderBy(order, F.col("ticker").asc()))
        sides.append(
            best.withColumn("side", F.lit(side))
            .select("side", rank.cast("int").alias("rank"), "ticker_id", "ticker", "earning")
        )
    return sides[0].unionByName(sides[1])


def _share(df: DataFrame, value: str) -> DataFrame:
    """Attach ``share`` = value / total over all rows (NULL when the total is
    0). The rows are one day's assets or exchanges: they are cached once, the
    total comes back as one number, and no row leaves its partition."""
    df = df.cache()
    total = df.agg(F.sum(value).alias("t")).first()["t"]
    share = F.lit(None).cast("double") if not total else F.col(value) / F.lit(float(total))
    return df.withColumn("share", share)


def asset_allocation(snapshot: DataFrame, assets: DataFrame, date_id: int) -> DataFrame:
    """Each asset's base value, earning and share of the day's total."""
    day = _on_day(snapshot, date_id).join(
        assets.select("ticker_id", "ticker", "asset_name").dropDuplicates(["ticker_id"]), "ticker_id")
    return _share(
        day.select("ticker_id", "ticker", "asset_name", "market_value_base", _earning().alias("earning")),
        "market_value_base")


def return_attribution(snapshot: DataFrame, date_id: int) -> DataFrame:
    """Earning split into an asset-price part (value at the blended cost rate
    minus base cost) and a currency part (base value minus value at the cost
    rate); per asset plus a total row with a NULL ticker_id."""
    day = _on_day(snapshot, date_id).select(
        "ticker_id",
        (F.col("market_value_on_cost_currency") - F.col("cumulative_cost_base")).alias("asset_earning"),
        (F.col("market_value_base") - F.col("market_value_on_cost_currency")).alias("fx_earning"),
        _earning().alias("earning"),
    )
    total = day.agg(*[F.sum(c).alias(c) for c in ("asset_earning", "fx_earning", "earning")]).select(
        F.lit(None).cast("long").alias("ticker_id"), "asset_earning", "fx_earning", "earning")
    return day.unionByName(total)


def holdings_as_of(closing: DataFrame, assets: DataFrame) -> DataFrame:
    """Open positions (|quantity| >= residue) of a closing snapshot with
    attributes, price and values."""
    return (
        closing.filter(F.abs("cumulative_amount") >= F.lit(RESIDUE))
        .join(assets.dropDuplicates(["ticker_id"]), "ticker_id")
        .select(
            "ticker_id", "ticker", "asset_name", "exchange_code", "currency_code",
            F.col("cumulative_amount").alias("quantity"), F.col("asset_price").alias("price"),
            "market_value", "market_value_base",
        )
    )


def value_by_currency(snapshot: DataFrame, assets: DataFrame) -> DataFrame:
    """Local and base value per asset currency per day. The asset list is
    small and joins map-side; the aggregate is partial before its shuffle."""
    return (
        snapshot.join(assets.select("ticker_id", "currency_code").dropDuplicates(["ticker_id"]), "ticker_id")
        .groupBy("date_id", "currency_code")
        .agg(F.sum("market_value").alias("market_value"),
             F.sum("market_value_base").alias("market_value_base"))
    )


def value_by_exchange(snapshot: DataFrame, assets: DataFrame) -> DataFrame:
    """Base value per listing exchange per day, 0 while its assets are worth nothing."""
    return (
        snapshot.join(assets.select("ticker_id", "exchange_code").dropDuplicates(["ticker_id"]), "ticker_id")
        .groupBy("date_id", "exchange_code")
        .agg(F.coalesce(F.sum("market_value_base"), F.lit(0.0)).alias("market_value_base"))
    )


def allocation_by_exchange(snapshot: DataFrame, assets: DataFrame, date_id: int) -> DataFrame:
    """Base value, asset count and share per listing exchange on one day."""
    per = (
        _on_day(snapshot, date_id)
        .join(assets.select("ticker_id", "exchange_code").dropDuplicates(["ticker_id"]), "ticker_id")
        .groupBy("exchange_code")
        .agg(F.count(F.lit(1)).alias("assets"), F.sum("market_value_base").alias("market_value_base"))
    )
    return _share(per.select("exchange_code", "assets", "market_value_base"), "market_value_base")


def time_weighted_returns(gains: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly and cumulative return, unaffected by money paid in or taken out:
    the chained daily gains over the previous day's value (0 where that is
    below a cent). ``gains`` comes from ``valuation.daily_gains``."""
    factor = F.when(F.col("before") >= 0.01, 1 + F.col("gain") / F.col("before")).otherwise(1.0)
    months = (
        calendar.select("date_id", "date_year", "date_month").join(gains, "date_id", "left")
        .groupBy("date_year", "date_month")
        .agg(F.product(factor).alias("factor"),
             F.coalesce(F.max_by("market_value_base", "date_id"), F.lit(0.0)).alias("market_value_base"))
    )
    # One row per calendar month is left, so a single task chains them.
    upto = Window.orderBy("date_year", "date_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "date_year", "date_month", (F.col("factor") - 1).alias("monthly_return"),
        (F.product("factor").over(upto) - 1).alias("cumulative_return"), "market_value_base")


def month_end_values(values: DataFrame, calendar: DataFrame) -> DataFrame:
    """Value and cost on the last calendar day of each month (as_of for the
    last, partial month)."""
    ends = calendar.groupBy("date_year", "date_month").agg(F.max("date").alias("month_end"))
    keyed = calendar.select("date_id", "date")
    return (
        ends.join(keyed, ends.month_end == keyed.date)
        .join(values, "date_id")
        .select("date_year", "date_month", "month_end", "market_value_base", "cumulative_cost_base")
    )


def monthly_net_investment(flows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net base-currency money in (buys) or out (sales) per calendar month,
    net quantity and the number of assets traded; months without trades
    give zeros."""
    months = calendar.select("date_year", "date_month").distinct()
    per = (
        flows.join(calendar.select("date_id", "date_year", "date_month"), "date_id")
        .groupBy("date_year", "date_month")
        .agg(
            F.sum(F.coalesce("daily_cost_base", F.lit(0.0))).alias("trades_cost_base"),
            F.sum("daily_amount").alias("quantity_net"),
            F.countDistinct("ticker_id").alias("assets_traded"),
        )
    )
    return months.join(per, ["date_year", "date_month"], "left").select(
        "date_year", "date_month",
        F.coalesce("trades_cost_base", F.lit(0.0)).alias("trades_cost_base"),
        F.coalesce("quantity_net", F.lit(0.0)).alias("quantity_net"),
        F.coalesce("assets_traded", F.lit(0)).cast("long").alias("assets_traded"),
    )


def value_change_daily(values: DataFrame, flows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Day-over-day change of total base value, split into the day's net
    trade flow and the rest (market movement). The previous day is found by
    an equi-join on its key rather than a window over the whole calendar."""
    net = flows.groupBy("date_id").agg(
        F.sum(F.coalesce("daily_cost_base", F.lit(0.0))).alias("net_flow_base"))
    days = calendar.select("date_id", date_key(F.date_sub("date", 1)).alias("prev_id"))
    prev = values.select(F.col("date_id").alias("prev_id"), F.col("market_value_base").alias("prev_value"))
    change = F.col("market_value_base") - F.col("prev_value")
    return (
        values.join(days, "date_id")
        .join(prev, "prev_id", "left")
        .join(net, "date_id", "left")
        .select(
            "date_id", "market_value_base", change.alias("change"),
            F.coalesce("net_flow_base", F.lit(0.0)).alias("net_flow_base"),
        )
        .withColumn("market_effect", F.col("change") - F.col("net_flow_base"))
    )


def approx_distinct_tickers_by_month(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct assets (trimmed, upper-cased tickers) and exact
    trade count per month of trade date. HyperLogLog++ keeps a fixed-size
    sketch per month, so a month with a third of all rows costs no more
    memory than any other."""
    t = tx.filter(F.col("date").isNotNull() & F.col("ticker").isNotNull())
    return t.groupBy(F.year("date").alias("date_year"), F.month("date").alias("date_month")).agg(
        F.approx_count_distinct(strip_ws("ticker"), rsd).cast("long").alias("distinct_tickers"),
        F.count(F.lit(1)).alias("trades"),
    )


def position_value_quantiles(snapshot: DataFrame, calendar: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-zero daily
    position values in base currency per year (Greenwald-Khanna sketch with
    rank error about 1/accuracy), with the exact count of observations."""
    v = (
        snapshot.filter(F.col("market_value_base") != 0)
        .join(calendar.select("date_id", "date_year"), "date_id")
    )
    q = F.percentile_approx("market_value_base", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("date_year").agg(F.count(F.lit(1)).alias("observations"), q.alias("q")).select(
        "date_year", "observations",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )
