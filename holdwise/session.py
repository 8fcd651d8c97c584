"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins from measured
# shuffle sizes and splits skewed partitions; the session time zone is UTC
# because load timestamps and quote days are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    An explicit argument wins; otherwise the cluster's ``spark.checkpoint.dir``
    is used. Only a session that runs on this machine alone gets a temporary
    folder if it has none: on a cluster every executor must see the same one.
    """
    if explicit:
        return explicit.rstrip("/")
    context = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not found:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "no shared work folder: set spark.checkpoint.dir or pass one explicitly"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        found = context.getCheckpointDir()
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, label: str, explicit: str | None = None) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return f"{work_dir(spark, explicit)}/{label}-{uuid.uuid4().hex[:12]}"
