"""Table writes on a shared file system.

Raw feeds are append-only tables with one folder of Parquet files per load,
whether a stream or a batch job wrote it. Spark commits the files, and adding an
empty file makes the load part of the table. Nothing is renamed, so this holds on
object stores too, and any load can be retried. Tables that are replaced as a
whole (the asset catalog, the published marts) are written to a new version
folder first; a version becomes visible only when a small marker naming it
is added to the table's ``_published`` folder. Markers are never rewritten,
so readers see either the old version or the new one, never a mix.

File-system calls go through Hadoop's FileSystem API, so the same code runs
on local disks, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKERS = "_published"
FINISHED, ROWS = "_finished", "rows-"
# Takes about as long as Parquet's default and leaves smaller files.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists.

    The text is written under a temporary name first, so that no reader finds
    the file without it. Names that start with a dot are not markers."""
    fs, p = _fs(spark, path)
    folder, name = path.rsplit("/", 1)
    temporary = _fs(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")[1]
    out = fs.create(temporary, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(temporary, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def loads(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each finished load of ``table``, by label.

    If two attempts at one load both finished, they hold the same rows, and one
    of them counts, the same for every reader."""
    names = sorted(list_names(spark, f"{table}/{FINISHED}"), reverse=True)
    return {label: f"{table}/{ROWS}{attempt}" for label, attempt in (name.rsplit("@", 1) for name in names)}


def append_load(df: DataFrame, table: str, label: str | None = None) -> str:
    """Append rows to ``table`` as one load and return the load's folder.

    Spark writes and commits the rows in a folder of their own. They become part of
    the table when an empty file named after label and folder is added, so readers
    see all of them or none. A load whose label has finished before adds nothing,
    and attempts that overlap leave its rows once. Without a label the load gets a new one."""
    spark = df.sparkSession
    label = label or uuid.uuid4().hex
    if label not in loads(spark, table):
        attempt = uuid.uuid4().hex
        df.write.option("compression", COMPRESSION).parquet(f"{table}/{ROWS}{attempt}")
        fs, finished = _fs(spark, f"{table}/{FINISHED}/{label}@{attempt}")
        fs.create(finished, False).close()
    return loads(spark, table)[label]


def read_loads(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of a table made of loads (none if nothing was loaded yet)."""
    folders = loads(spark, table).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def published(spark: SparkSession, table: str) -> str | None:
    """What the latest marker of ``table`` says, if there is one."""
    markers = [m for m in list_names(spark, f"{table}/{MARKERS}") if not m.startswith(".")]
    return read_text(spark, f"{table}/{MARKERS}/{markers[-1]}").strip() if markers else None


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the latest published version of ``table``, if any."""
    version = published(spark, table)
    return version and f"{table}/{version}"


def next_marker(spark: SparkSession, table: str) -> str:
    markers = [m for m in list_names(spark, f"{table}/{MARKERS}") if not m.startswith(".")]
    return f"{(int(markers[-1]) + 1) if markers else 1:012d}"


def stage_version(table: str) -> str:
    """A fresh, unpublished version folder name under ``table``."""
    return f"v-{uuid.uuid4().hex}"


def publish(spark: SparkSession, table: str, version: str) -> None:
    """Make ``version`` (already fully written under ``table``) current."""
    write_text(spark, f"{table}/{MARKERS}/{next_marker(spark, table)}", version)


def drop_version(spark: SparkSession, path: str) -> None:
    """Delete a superseded version that the calling run published itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Write ``df`` as a new version of ``table`` and publish it in one step."""
    version = stage_version(table)
    df.write.parquet(f"{table}/{version}")
    publish(spark, table, version)
    return f"{table}/{version}"


def read_current(spark: SparkSession, table: str, schema) -> DataFrame:
    """The published version of a replaced table (empty if none yet)."""
    path = current_version(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
