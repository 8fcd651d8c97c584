"""The scheduled nightly run: extract-load, then rebuild and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdwise.config import Params
from holdwise.plans import loads, warehouse


def nightly_refresh(wh: loads.Warehouse, new_trades: DataFrame | None, price_responses: DataFrame,
                    metadata_responses: DataFrame, fx_responses: DataFrame,
                    params: Params | None = None, night: str | None = None) -> DataFrame:
    """Run daily_ingest; if it succeeds, rebuild the marts and publish them
    when every check passes. Returns the per-table build summary. Retries
    pass the same ``night``, so that nothing is loaded twice."""
    loads.daily_ingest(wh, new_trades, price_responses, metadata_responses, fx_responses, night)
    return warehouse.materialize_layers(wh.spark, wh.raw(), wh.path("marts"), params)
