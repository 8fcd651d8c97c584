"""Replay of every nightly run: what the portfolio was worth as known then.

Run L sees the ledger rows loaded at or before L and values the day
``as_of_L`` = (UTC day of L) - 1. Instead of rebuilding a snapshot per run,
the replay puts three kinds of events on one timeline per ticker:

* a trade counts from ``max(loaded_at, midnight after its trade day)``: it
  is known and its day is inside the run's calendar;
* a price dated p counts for runs whose as_of is p or later, i.e. from
  midnight after p;
* a marker from which on the ticker is a valued asset: from its
  first load until a second currency (two dimension rows) appears, and
  only if its metadata is unambiguous.

One shuffle on the ticker and one window over the events then give quantity,
base cost and last price between any two of them, and each run falls between two. Runs are valued in stretches of a few years; each
stretch starts from the per-ticker totals of all earlier events. A replay first
looks up which runs it has valued already and only values the others, so it
can be stopped at any time and picks up runs that were added since.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.config import RESIDUE, Params
from holdwise.functions.columns import date_key, ledger_date, per_rate, utc_day
from holdwise.operators import timeseries as ts
from holdwise.operators.clean import clean_metadata
from holdwise.plans.layers import Layers
from holdwise.sources import store
from holdwise.sources.tables import RawTables

RESULT = T.StructType([
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("market_value_base", T.DoubleType()),
    T.StructField("cumulative_cost_base", T.DoubleType()),
    T.StructField("open_assets", T.LongType()),
])


def _midnight_after(date_col) -> F.Column:
    """UTC midnight starting the day after ``date_col``."""
    return F.timestamp_seconds((F.unix_date(date_col) + 1).cast("long") * 86400)


class Replay:
    """The time-independent inputs of the replay, built once."""

    def __init__(self, raw: RawTables, floor):
        ledger = raw.ledger.select(
            "loaded_at", F.upper("ticker").alias("ticker"), F.upper("currency_code").alias("currency_code"),
            "trade_price", "amount",
            ledger_date("trade_date").alias("date"),
        )
        # One row per nightly load: small, cached and counted once.
        self.runs = raw.ledger.select("loaded_at").distinct().select(
            "loaded_at", F.date_sub(utc_day("loaded_at"), 1).alias("as_of")).cache()
        stats = self.runs.agg(F.max("as_of"), F.count(F.lit(1))).first()
        last, self.run_count = stats[0], stats[1]
        # The latest run's calendar covers every earlier run's: prices and
        # rates dated before a run's calendar start lie before the floor.
        self.layers = Layers(raw, Params(as_of=last, floor=floor))
        self.floor = self.layers.params.floor
        self.ledger = ledger

        meta_rows = clean_metadata(raw.catalog).groupBy("ticker").agg(F.count(F.lit(1)).alias("k"))
        pairs = (
            ledger.filter(F.col("ticker").isNotNull())
            .groupBy("ticker", "currency_code").agg(F.min("loaded_at").alias("since"))
            .groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("since", "currency_code"))).alias("p"))
        )
        # Valued from the first load until a second currency appears.
        self.assets, _ = ts.small_side(pairs.join(meta_rows.filter(F.col("k") == 1), "ticker").select(
            "ticker",
            F.col("p")[0]["since"].alias("first"),
            F.get(F.col("p"), 1)["since"].alias("until"),
            F.col("p")[0]["currency_code"].alias("currency_code"),
        ))

    def cache_events(self) -> None:
        """Keep the aggregated trade and price events for all chunks."""
        self._trades = self._trade_events().cache()
        self._prices = self._price_events().cache()

    def trade_events(self) -> DataFrame:
        return self._trades if hasattr(self, "_trades") else self._trade_events()

    def price_events(self) -> DataFrame:
        return self._prices if hasattr(self, "_prices") else self._price_events()

    def _trade_events(self) -> DataFrame:
        """Trade contributions, pre-aggregated per (ticker, time they count)."""
        rates = self.layers.rate_grid
        t = (
            self.ledger.filter(F.col("date").isNotNull() & (F.col("date") >= F.lit(self.floor)))
            .join(self.assets.select("ticker", F.col("currency_code").alias("_c")), "ticker", "left_semi")
            .withColumn("date_id", date_key("date"))
            .join(rates, ["date_id", "currency_code"], "left")
        )
        cost = F.col("trade_price") * F.col("amount")
        return (
            t.groupBy("ticker", F.greatest("loaded_at", _midnight_after(F.col("date"))).alias("at"))
            .agg(F.sum("amount").alias("q"), F.sum(per_rate(cost, "currency_rate")).alias("cb"))
        )

    def _price_events(self) -> DataFrame:
        bounds = self.layers.bounds
        day = self.layers.clean_prices.filter(
            F.col("price").isNotNull() & ts.in_calendar("date", bounds)
        ).groupBy("ticker", "date").agg(F.max("price").alias("price"))
        return day.join(self.assets.select("ticker"), "ticker", "left_semi").select(
            "ticker", _midnight_after(F.col("date")).alias("at"), "price")

    def value_runs(self, runs: DataFrame, first: int, last: int) -> tuple[DataFrame, DataFrame]:
        """Results of the given runs, loaded between two instants (microseconds
        since 1970, both included), and the cached events they stem from."""
        lo, hi = F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last + 1))
        in_stretch = (F.col("at") >= lo) & (F.col("at") < hi)
        trades = self.trade_events().filter(in_stretch)
        prices = self.price_events().filter(in_stretch)
        runs_by_day, _ = ts.small_side(runs.withColumn("day", utc_day("loaded_at")))
        markers = self.assets.select(
            "ticker", "currency_code", F.greatest(F.col("first"), lo).alias("at"),
            F.least(F.coalesce("until", hi), hi).alias("to_ts"),
        ).filter(F.col("at") < F.col("to_ts"))

        # All that happened before, as one trade and one price per ticker.
        before = F.lit(first - 1)
        traded = self.trade_events().filter(F.col("at") < lo).groupBy("ticker").agg(F.sum("q").alias("q"), F.sum("cb").alias("cb"))
        priced = self.price_events().filter(F.col("at") < lo).groupBy("ticker").agg(F.max_by("price", "at").alias("price"))
        events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
            traded.withColumn("at", F.timestamp_micros(before)), priced.withColumn("at", F.timestamp_micros(before)),
            trades, prices, markers,
        ]).repartition("ticker").persist()
        # One row per ticker and stretch of time without an event, laid out over its runs at the end.
        by_time = Window.partitionBy("ticker").orderBy("at")
        upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        states = events.select(
            "ticker", "at", F.lead("at").over(by_time).alias("following"),
            *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("currency_code", "to_ts")],
            F.coalesce(F.sum("q").over(upto), F.lit(0.0)).alias("q_run"),
            F.coalesce(F.sum("cb").over(upto), F.lit(0.0)).alias("cb_run"),
            F.last("price", ignorenulls=True).over(upto).alias("p_run"),
        # Before its marker a ticker is not valued. Of events at one instant, the last has seen them all.
        ).filter("to_ts IS NOT NULL").withColumn("end", F.least("following", "to_ts")).filter(F.col("at") < F.col("end"))
        last_day = utc_day(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
        timeline = states.withColumn("day", F.explode(F.sequence(utc_day("at"), last_day))).join(runs_by_day, "day").filter(
            (F.col("loaded_at") >= F.col("at")) & (F.col("loaded_at") < F.col("end")))
        valued = timeline.withColumn("date_id", date_key("as_of")).join(
            self.layers.rate_grid, ["date_id", "currency_code"], "left")
        per_run = valued.groupBy("loaded_at").agg(
            F.sum(F.coalesce(per_rate(F.col("q_run") * F.col("p_run"), "currency_rate"), F.lit(0.0))).alias("mvb"),
            F.sum("cb_run").alias("cb"),
            F.count_if(F.abs("q_run") >= F.lit(RESIDUE)).alias("open_assets"),
        )
        result = runs.join(per_run, "loaded_at", "left").select(
            "loaded_at", "as_of",
            F.coalesce("mvb", F.lit(0.0)).alias("market_value_base"),
            F.coalesce("cb", F.lit(0.0)).alias("cumulative_cost_base"),
            F.coalesce("open_assets", F.lit(0)).cast("long").alias("open_assets"),
        )
        return result, events


def finished_runs(spark: SparkSession, out: str) -> DataFrame:
    """Results of all stretches that were written completely."""
    done = [f"{out}/runs/{name}" for name in store.list_names(spark, f"{out}/_done") if not name.startswith(".")]
    return spark.read.schema(RESULT).parquet(*done) if done else spark.createDataFrame([], RESULT)


def history_replay(spark: SparkSession, raw: RawTables, out: str, floor=None,
                   years_per_stretch: int = 3) -> DataFrame:
    """Value every nightly run as of its own yesterday.

    Results are written under ``out`` in stretches of ``years_per_stretch``
    calendar years. Runs found there are not valued again."""
    replay = Replay(raw, floor or Params().floor)
    open_runs = replay.runs.join(finished_runs(spark, out).select("loaded_at"), "loaded_at", "left_anti").cache()
    instant = F.unix_micros("loaded_at")
    # One row per few years.
    stretches = open_runs.groupBy(F.floor(F.year(utc_day("loaded_at")) / years_per_stretch).alias("stretch")).agg(
        F.min(instant).alias("first"), F.max(instant).alias("last")).orderBy("first").collect()
    if stretches:
        replay.cache_events()
    for _, first, last in stretches:
        runs = open_runs.filter(instant.between(first, last))
        result, events = replay.value_runs(runs, first, last)
        name = uuid.uuid4().hex
        result.write.parquet(f"{out}/runs/{name}")
        store.write_text(spark, f"{out}/_done/{name}", "done")
        events.unpersist()
    open_runs.unpersist()
    replay.layers.release()
    return finished_runs(spark, out)
