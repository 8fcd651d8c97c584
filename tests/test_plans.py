import datetime as dt
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from holdwise.config import Params
from holdwise.plans import replay, restatement, warehouse
from holdwise.plans.layers import Layers
from holdwise.sources import store
from holdwise.sources.tables import RawTables
from tests import example


def test_marts_publish_only_when_checks_pass(spark, scratch):
    marts = f"{scratch}/marts"
    good = warehouse.materialize_layers(spark, example.raw_tables(spark), marts, Params(as_of=example.AS_OF))
    assert {r.table_name: (r.row_count, r.published) for r in good.collect()}["daily_snapshot"] == (15, True)
    first = store.current_version(spark, marts)
    short = example.LEDGER + [("2026-05-05", "AAA", 1.0, "USD", -7.0, example.LOADED)]
    bad = warehouse.materialize_layers(spark, example.raw_tables(spark, ledger=short), marts,
                                       Params(as_of=example.AS_OF))
    assert not any(r.published for r in bad.collect())
    assert store.current_version(spark, marts) == first
    assert warehouse.published_mart(spark, marts, "dim_date").count() == 5


def test_upsert_equals_full_rebuild(spark, data_dir, scratch):
    raw = RawTables.read(spark, f"{data_dir}/sf0.001")
    params = Params(as_of="2026-06-30")
    table = f"{scratch}/snapshot"
    cutoff = "2026-01-01 00:00:00"
    restatement.store_snapshot(spark, raw.ledger_loaded_before(cutoff), params, table)
    restatement.snapshot_upsert(spark, raw, params, table, cutoff)
    got = restatement.read_snapshot(spark, table)
    want = Layers(raw, params).daily_snapshot
    assert got.count() == want.count()
    diff = restatement.compare_snapshots(want, got).count() + restatement.compare_snapshots(got, want).count()
    assert diff == 0


def test_history_replay_matches_per_run_rebuild(spark, data_dir, scratch):
    raw = RawTables.read(spark, f"{data_dir}/sf0.001")
    out = replay.history_replay(spark, raw, f"{scratch}/replay").toPandas().set_index("loaded_at").sort_index()
    assert len(out) == raw.ledger.select("loaded_at").distinct().count()
    for i in (0, 3, len(out) // 2, len(out) - 1):
        run = out.index[i]
        as_of = out.iloc[i]["as_of"]
        known = RawTables(raw.ledger.filter(F.col("loaded_at") <= F.lit(run)), raw.prices, raw.fx, raw.catalog)
        m = Layers(known, Params(as_of=as_of))
        day = as_of.year * 10000 + as_of.month * 100 + as_of.day
        want = m.daily_snapshot.filter(F.col("date_id") == day).agg(
            F.coalesce(F.sum("market_value_base"), F.lit(0.0)),
            F.coalesce(F.sum("cumulative_cost_base"), F.lit(0.0)),
            F.count_if(F.abs("cumulative_amount") >= 1e-9)).first()
        got = out.iloc[i]
        assert got["market_value_base"] == pytest.approx(want[0], rel=1e-9, abs=1e-6)
        assert got["cumulative_cost_base"] == pytest.approx(want[1], rel=1e-9, abs=1e-6)
        assert got["open_assets"] == want[2]


def test_history_replay_resumes(spark, data_dir, scratch):
    """A replay that knew only some nights, or lost a stretch midway, ends like an unbroken one."""
    raw = RawTables.read(spark, f"{data_dir}/sf0.001")
    whole = replay.history_replay(spark, raw, f"{scratch}/whole").toPandas().sort_values("loaded_at").reset_index(drop=True)
    out = f"{scratch}/replay"
    first = replay.history_replay(spark, raw.ledger_loaded_before("2020-03-01 00:00:00"), out).count()
    done = store.list_names(spark, f"{out}/_done")
    # A stretch that was being written when the replay stopped has no marker.
    spark.createDataFrame([], replay.RESULT).write.parquet(f"{out}/runs/unfinished")
    again = replay.history_replay(spark, raw, out).toPandas().sort_values("loaded_at").reset_index(drop=True)
    assert 0 < first < len(whole) == len(again) == again["loaded_at"].nunique()
    assert set(done) < set(store.list_names(spark, f"{out}/_done"))
    pd.testing.assert_frame_equal(again, whole, rtol=1e-9)


def test_history_replay_keeps_prices_from_before_the_first_load(spark, scratch):
    day = dt.datetime(2026, 5, 4, 2, tzinfo=dt.timezone.utc)
    raw = RawTables(
        ledger=spark.createDataFrame([("2026-05-03", "AAA", 9.0, "USD", 3.0, day)], "trade_date string, ticker string, trade_price double, currency_code string, amount double, loaded_at timestamp"),
        prices=spark.createDataFrame([("2025-12-10", "AAA", 20.0)], "dates string, tickers string, price double"),
        fx=spark.createDataFrame([("2025-12-01", "USD", 2.0)], "dates string, currency_code string, rate double"),
        catalog=spark.createDataFrame([("AAA", "Asset", "NYSE")], "tickers string, asset_name string, exchange_code string"))
    assert [r["market_value_base"] for r in replay.history_replay(spark, raw, f"{scratch}/early").collect()] == [30.0]


def test_leftover_temporary_marker_is_ignored(spark, scratch):
    table = f"{scratch}/table"
    store.replace_table(spark, spark.range(3), table)
    open(f"{table}/{store.MARKERS}/.000000000002-half", "w").close()
    assert store.read_current(spark, table, "id long").count() == 3
    store.replace_table(spark, spark.range(5), table)
    assert store.read_current(spark, table, "id long").count() == 5


def test_overlapping_attempts_at_a_load_leave_each_row_once(spark, scratch, monkeypatch):
    """Both attempts look for the load before either has finished."""
    rows = spark.range(5)
    with monkeypatch.context() as patch:
        known = store.loads
        patch.setattr(store, "loads", lambda spark, table: known(spark, table) if len(store.list_names(spark, table)) > 3 else Unfinished(known(spark, table)))
        store.append_load(rows, f"{scratch}/table", "night")
        store.append_load(rows, f"{scratch}/table", "night")
    store.append_load(rows, f"{scratch}/table", "night")
    store.append_load(spark.range(5, 7), f"{scratch}/table", "next")
    assert len([n for n in store.list_names(spark, f"{scratch}/table") if n.startswith(store.ROWS)]) == 3
    assert sorted(r["id"] for r in store.read_loads(spark, f"{scratch}/table", rows.schema).collect()) == list(range(7))
    # Rows of an attempt that stopped before it finished are not part of the table.
    rows.write.parquet(f"{scratch}/table/{store.ROWS}stopped")
    assert store.read_loads(spark, f"{scratch}/table", rows.schema).count() == 7


class Unfinished(dict):
    """Loads as an attempt sees them that began before any had finished."""

    def __contains__(self, label):
        return False
