"""What late trades change, and keeping a stored snapshot current.

Back-dated trades restate history: every day from the trade date onward
changes for that asset. ``snapshot_restatement`` lists the changed rows;
``snapshot_upsert`` recomputes only the assets touched by new trades and
merges them into the stored snapshot, publishing the merged table as a new
version in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.config import Params
from holdwise.functions.columns import asset_key, date_key
from holdwise.operators import timeseries as ts
from holdwise.operators import valuation
from holdwise.plans.layers import Layers
from holdwise.schemas import SNAPSHOT_MEASURES
from holdwise.sources import store
from holdwise.sources.tables import RawTables

KEY = ["date_id", "ticker_id"]
SNAPSHOT = T.StructType(
    [T.StructField("date_id", T.LongType()), T.StructField("ticker_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in SNAPSHOT_MEASURES]
)


def _differs(a: str, b: str) -> F.Column:
    """|a-b| > 1e-9 * max(1, |a|, |b|), NULL-safe."""
    x, y = F.col(a), F.col(b)
    scale = F.greatest(F.lit(1.0), F.abs(x), F.abs(y))
    return F.coalesce(F.abs(x - y) > F.lit(1e-9) * scale, ~(x.isNull() & y.isNull()))


def _changed(rows: DataFrame, known: F.Column) -> DataFrame:
    """Rows that are new or whose measures differ from those named ``before_...``."""
    changed = ~known
    for c in SNAPSHOT_MEASURES:
        changed = changed | _differs(c, f"before_{c}")
    shown = ["cumulative_amount", "market_value_base", "cumulative_cost_base"]
    return rows.filter(changed).select(*KEY, *[
        x for c in shown for x in (F.when(known, F.col(f"before_{c}")).alias(f"before_{c}"), F.col(c).alias(f"after_{c}"))])


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """After-rows that are new or whose measures differ from before.

    Both snapshots come out of their window already hash-partitioned on
    ticker_id, so they are unioned and grouped on the key instead of
    joined: the grouping reuses that partitioning rather than shuffling
    both sides again on (date_id, ticker_id)."""
    b = before.select(*KEY, *[F.col(c).alias(f"before_{c}") for c in SNAPSHOT_MEASURES], F.lit(True).alias("_b"))
    a = after.select(*KEY, *SNAPSHOT_MEASURES, F.lit(True).alias("_a"))
    both = a.unionByName(b, allowMissingColumns=True)
    both = both.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in both.columns if c not in KEY])
    return _changed(both.filter("_a"), F.col("_b").isNotNull())


def snapshot_restatement(raw: RawTables, params: Params, cutoff) -> DataFrame:
    """Snapshot rows that change when ledger rows loaded at or after
    ``cutoff`` are added to those loaded before it.

    Only assets whose tickers appear in the newer rows can change: an
    asset's dimension rows, flows and prices come from its own ticker, and
    each currency's rates fill independently. Those assets are valued once,
    on one grid that carries both sets of flows. If the calendar itself moved,
    two whole snapshots are compared instead."""
    params = Layers(raw, params).params
    before = Layers(raw.ledger_loaded_before(cutoff), params)
    after = Layers(raw, params)
    if before.bounds != after.bounds:
        return compare_snapshots(before.daily_snapshot, after.daily_snapshot)
    touched = (
        raw.ledger_loaded_since(cutoff).ledger
        .select(asset_key(F.upper("ticker")).alias("ticker_id"))
        .filter(F.col("ticker_id").isNotNull()).distinct()
    )
    after.snapshot_assets = after.snapshot_assets.join(touched, "ticker_id", "left_semi")
    earlier = valuation.daily_trade_flows(before.clean_transactions, after.snapshot_assets, after.rate_grid, after.bounds)
    rows = valuation.snapshot_with_earlier(
        after.snapshot_assets, after.quotes, after.trade_flows, earlier, after.rate_grid, after.bounds)
    known = before.snapshot_assets.select("ticker_id", F.lit(True).alias("_b"))
    return _changed(rows.join(known, "ticker_id", "left"), F.col("_b").isNotNull())


def store_snapshot(spark: SparkSession, raw: RawTables, params: Params, table: str) -> str:
    """Build the snapshot and publish it as the table's first version."""
    return store.replace_table(spark, Layers(raw, params).daily_snapshot, table)


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    return store.read_current(spark, table, SNAPSHOT)


def snapshot_upsert(spark: SparkSession, raw: RawTables, params: Params, table: str, cutoff) -> str:
    """Bring the stored snapshot (built from ledger rows loaded before
    ``cutoff``) up to date with all rows, recomputing only the assets whose
    tickers appear in the newer rows, from their earliest new trade day on.

    Rows of untouched assets and earlier days are carried over as stored;
    recomputed rows replace or add to them; assets that left the snapshot
    (a second currency arrived) are dropped. If the calendar itself moved,
    every asset is affected and the table is rebuilt."""
    old = Layers(raw.ledger_loaded_before(cutoff), params)
    new = Layers(raw, old.params)
    stored = read_snapshot(spark, table)
    if old.bounds != new.bounds:
        return store.replace_table(spark, new.daily_snapshot, table)

    fresh = Layers(raw.ledger_loaded_since(cutoff), old.params).clean_transactions
    touched = (
        fresh.filter(F.col("ticker").isNotNull())
        .groupBy("ticker").agg(F.min("date").alias("since"))
        .join(old.dim_assets.select("ticker").union(new.dim_assets.select("ticker")).distinct(), "ticker")
    )
    first = new.bounds[0] if new.bounds else None
    earlier = old.snapshot_assets.select("ticker_id", F.lit(True).alias("_known"))
    staying = new.snapshot_assets.select("ticker_id", F.lit(True).alias("_stays"))
    # One row per touched asset, so the stored rows are not shuffled to meet it.
    touched, _ = ts.small_side(
        touched.select(asset_key("ticker").alias("ticker_id"), "since")
        .join(earlier, "ticker_id", "left").join(staying, "ticker_id", "left")
        .select(
            "ticker_id",
            # An asset that left the snapshot keeps no rows at all. One new to the
            # snapshot, or a trade before the calendar or without a date, restates
            # the asset from the first day.
            F.when(F.col("_stays").isNull(), F.lit(0)).otherwise(
                date_key(F.when(F.col("_known").isNull() | F.col("since").isNull(), F.lit(first))
                         .otherwise(F.greatest(F.col("since"), F.lit(first))))).alias("since_id"),
        )
    )

    assets = new.snapshot_assets.join(touched.select("ticker_id"), "ticker_id", "left_semi")
    recomputed = Layers(raw, old.params)
    recomputed.snapshot_assets = assets
    changed = recomputed.daily_snapshot.join(touched, "ticker_id").filter(
        F.col("date_id") >= F.col("since_id")).drop("since_id")
    kept = stored.join(touched, "ticker_id", "left").filter(
        F.col("since_id").isNull() | (F.col("date_id") < F.col("since_id"))).drop("since_id")
    merged = kept.select(*SNAPSHOT.fieldNames()).unionByName(changed.select(*SNAPSHOT.fieldNames()))
    return store.replace_table(spark, merged, table)
