import numpy as np
from pyspark.sql import functions as F

from holdwise import jobs
from holdwise.config import Params
from holdwise.functions.columns import strip_ws
from holdwise.operators import reports
from holdwise.plans.layers import Layers
from holdwise.sources.tables import RawTables


def test_distinct_tickers_within_five_percent(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    got = {(r.date_year, r.date_month): (r.distinct_tickers, r.trades)
           for r in jobs.approx_distinct_tickers_by_month(spark, sf).collect()}
    tx = Layers(RawTables.read(spark, sf)).clean_transactions.filter("date IS NOT NULL AND ticker IS NOT NULL")
    exact = tx.groupBy(F.year("date").alias("y"), F.month("date").alias("m")).agg(
        F.countDistinct(strip_ws("ticker")).alias("d"), F.count(F.lit(1)).alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        d, n = got[(r.y, r.m)]
        assert n == r.n and abs(d - r.d) <= 0.05 * r.d


def test_quantiles_within_one_percent_rank(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    m = Layers(RawTables.read(spark, sf), Params(as_of="2026-06-30"))
    got = reports.position_value_quantiles(m.daily_snapshot, m.dim_date).collect()
    values = (m.daily_snapshot.filter("market_value_base != 0")
              .join(m.dim_date.select("date_id", "date_year"), "date_id")
              .select("date_year", "market_value_base").toPandas())
    for r in got:
        v = np.sort(values[values.date_year == r.date_year].market_value_base.to_numpy())
        assert r.observations == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = int(np.ceil(q * len(v)))
            lo, hi = np.searchsorted(v, est, "left") + 1, np.searchsorted(v, est, "right")
            assert lo - 0.01 * len(v) - 1 <= exact_rank <= hi + 0.01 * len(v) + 1
