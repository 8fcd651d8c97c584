"""Reading the raw tables of a warehouse folder with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of part files) with
    the table's declared schema; columns the schema lacks are not read."""
    schema = schemas.RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def ledger_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The landed trade ledger exactly as entered, with its fixed schema.

    ``fmt`` is ``parquet`` or ``csv`` (header line with the column names,
    as a spreadsheet export lands). An empty landing gives no rows and the
    same schema."""
    reader = spark.read.schema(schemas.TRADE_LEDGER)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(path)
    return reader.parquet(path)


def table_sql(spark: SparkSession, root: str, sql: str, tables: list[str] | None = None) -> DataFrame:
    """Run a SQL query over the raw tables of ``root``, each registered as
    a temporary view under its table name."""
    for name in tables or list(schemas.RAW_SCHEMAS):
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(sql)


def utc_instant(value) -> F.Column:
    """A time given as text is in UTC, whatever the session's time zone."""
    return F.lit(f"{value}Z").cast("timestamp") if isinstance(value, str) else F.lit(value)


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of the star schema."""

    ledger: DataFrame
    prices: DataFrame
    fx: DataFrame
    catalog: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(
            ledger=read_table(spark, root, "trade_ledger"),
            prices=read_table(spark, root, "price_quotes"),
            fx=read_table(spark, root, "fx_quotes"),
            catalog=read_table(spark, root, "asset_catalog"),
        )

    def ledger_loaded_before(self, cutoff) -> "RawTables":
        """The same tables as known before a ledger load time (other tables whole)."""
        return replace(self, ledger=self.ledger.filter(F.col("loaded_at") < utc_instant(cutoff)))

    def ledger_loaded_since(self, cutoff) -> "RawTables":
        """The same tables with only the ledger rows loaded at or after a time."""
        return replace(self, ledger=self.ledger.filter(F.col("loaded_at") >= utc_instant(cutoff)))
