"""Data checks. Each returns the offending rows (no rows means a pass);
``quality_report`` runs all of them as failure counts to gate publication.

Null counts are one aggregate pass per table (``count_if`` per column).
Uniqueness and key checks aggregate before they shuffle, so a hot key costs
one partial row per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.config import RESIDUE


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, failures) for each column, zero included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {pairs}) AS (column_name, failures)",
    )


def check_not_null(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Null counts for the given {table_name: (frame, columns)}."""
    return _union([null_counts(df, name, cols) for name, (df, cols) in tables.items()])


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values seen in more than one row, as text, with their count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), "occurrences",
        )
    )


def check_unique(targets: list[tuple[str, DataFrame, str]]) -> DataFrame:
    return _union([repeated_values(df, t, c) for t, df, c in targets])


def with_known_keys(child: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """The child's rows with a column ``<key>_known`` for each key that a parent
    has, NULL where it has not. ``parents`` maps a child column to (parent frame, field)."""
    for c, (parent, field) in parents.items():
        known = parent.select(F.col(field).alias(c)).filter(F.col(c).isNotNull()).distinct()
        child = child.join(known.withColumn(f"{c}_known", F.lit(True)), c, "left")
    return child


def is_orphan(column: str) -> Column:
    return F.col(column).isNotNull() & F.col(f"{column}_known").isNull()


def orphans(table: str, child: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Orphan keys of several columns of one child table, with the number of
    its rows that carry each, from one pass over the child. Only orphan rows are
    unpivoted and counted, so a clean child has nothing to shuffle for the count."""
    missing = F.array_compact(F.array(*[
        F.when(is_orphan(c), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))) for c in parents]))
    rows = with_known_keys(child.select(*parents), parents)
    return rows.select(F.explode(missing).alias("k")).groupBy("k.column_name", "k.value").agg(
        F.count(F.lit(1)).alias("failures")).select(F.lit(table).alias("table_name"), "column_name", "value", "failures")


def by_child(pairs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> dict[str, tuple[DataFrame, dict]]:
    """(child table, child frame, column, parent, field) pairs as one child frame and all its parents per table."""
    children: dict[str, tuple[DataFrame, dict]] = {}
    for table, child, column, parent, field in pairs:
        children.setdefault(table, (child, {}))[1][column] = (parent, field)
    return children


def check_relationship(pairs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Orphan keys of all pairs; columns of one child are checked in one pass."""
    return _union([orphans(table, child, parents) for table, (child, parents) in by_child(pairs).items()])


def negative_values(df: DataFrame, table: str, date: str, code: str, value: str) -> DataFrame:
    """Rows whose value is strictly negative; zero and NULL pass."""
    return df.filter(F.col(value) < 0).select(
        F.lit(table).alias("table_name"), F.col(date).alias("date"),
        F.col(code).alias("code"), F.col(value).alias("value"),
    )


def table_counts(df: DataFrame, table: str, not_null: list[str],
                 negative: str | None = None, extra: dict | None = None) -> DataFrame:
    """One aggregate pass over a table giving (table_name, check_name,
    column_name, failures) for its not-null checks, an optional
    below-zero check and further row-count rules (``extra`` maps
    (check_name, column_name) to a condition)."""
    rules = [("not_null", c, F.col(c).isNull()) for c in not_null]
    if negative:
        rules.append(("non_negative", negative, F.col(negative) < 0))
    rules += [(check, col, cond) for (check, col), cond in (extra or {}).items()]
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(col).cast("string").alias("column_name"),
                 F.col(f"r{i}").alias("failures"))
        for i, (check, col, _) in enumerate(rules)
    ]))
    return counts.select(rows.alias("x")).select(
        F.lit(table).alias("table_name"), "x.check_name", "x.column_name",
        F.col("x.failures").cast("long").alias("failures"))


def check_non_negative(prices: DataFrame, rates: DataFrame, trades: DataFrame) -> DataFrame:
    return (
        negative_values(prices, "clean_prices", "date", "ticker", "price")
        .unionByName(negative_values(rates, "clean_fx_rates", "date", "currency_code", "rate"))
        .unionByName(negative_values(trades, "clean_transactions", "date", "ticker", "trade_price"))
    )


def check_net_position(tx: DataFrame) -> DataFrame:
    """Tickers whose all-time net quantity is negative beyond float residue."""
    return (
        tx.groupBy("ticker").agg(F.sum("amount").alias("net_amount"))
        .filter(F.col("net_amount") < -RESIDUE)
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of equal values (NULLs grouping together) with more than one row."""
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_future(trades: DataFrame, as_of_id: int) -> DataFrame:
    """Trade fact rows dated after as_of; NULL dates pass."""
    return trades.filter(F.col("date_id") > F.lit(as_of_id)).select(
        "date_id", "ticker_id", "trade_price", "amount")
