"""Rebuild and publish the marts.

The six mart tables are written to a new run folder, read back, checked
there (so the checks read stored columns instead of recomputing the
build), and published together by one marker only when every check
passes. A failing build leaves the previously published marts in place;
its tables and quality report stay in the run folder for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.config import Params
from holdwise.operators import diagnostics
from holdwise.plans import checks
from holdwise.plans.layers import Layers
from holdwise.sources import store
from holdwise.sources.tables import RawTables

MARTS = ["dim_assets", "dim_date", "fact_transactions", "fact_asset_prices",
         "fact_fx_rates", "daily_snapshot"]
RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published", T.BooleanType()),
])


def materialize_layers(spark: SparkSession, raw: RawTables, marts_root: str,
                       params: Params | None = None) -> DataFrame:
    """Build, check and (if clean) publish the six mart tables under
    ``marts_root``. Returns (table_name, row_count, published)."""
    m = Layers(raw, params)
    version = store.stage_version(marts_root)
    run = f"{marts_root}/{version}"
    for name in MARTS:
        getattr(m, name).write.option("compression", store.COMPRESSION).parquet(f"{run}/{name}")
    m.release()

    # Check the stored tables: dims and facts are read back, not rebuilt.
    stored = Layers(raw, m.params)
    for name in MARTS:
        setattr(stored, name, spark.read.parquet(f"{run}/{name}"))
    report = checks.quality_report(stored)
    report.write.parquet(f"{run}/_quality_report")
    report = spark.read.parquet(f"{run}/_quality_report")
    duplicates = diagnostics.duplicate_price_days(stored.clean_prices)
    failures = report.agg(F.sum("failures")).first()[0] or 0
    clean = failures == 0 and duplicates.isEmpty()
    if clean:
        store.publish(spark, marts_root, version)
    counts = [(name, spark.read.parquet(f"{run}/{name}").count(), clean) for name in MARTS]
    return spark.createDataFrame(counts, RESULT)


def published_mart(spark: SparkSession, marts_root: str, name: str) -> DataFrame | None:
    """A table of the currently published build, or None before the first."""
    run = store.current_version(spark, marts_root)
    return None if run is None else spark.read.parquet(f"{run}/{name}")
