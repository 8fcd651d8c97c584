"""Work lists: which tickers and currencies the nightly fetch asks for.

They run on the raw ledger, so they are case- and padding-sensitive:
`abc`, `ABC` and ` ABC` are different groups. Each is one grouped aggregate
with a map-side partial step, so a ticker holding a third of all rows
reaches the shuffle as one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.config import DEFAULT_BASE, RESIDUE


def _open_long(net):
    # Nets within float residue of zero count as closed.
    return (F.abs(net) >= F.lit(RESIDUE)) & (net > 0)


def active_tickers(raw_ledger: DataFrame) -> DataFrame:
    """Tickers, as typed, whose net traded quantity is strictly positive."""
    return (
        raw_ledger.groupBy("ticker")
        .agg(F.sum("amount").alias("net"))
        .filter(_open_long(F.col("net")))
        .select("ticker")
    )


def all_tickers(raw_ledger: DataFrame) -> DataFrame:
    """Every non-null ticker ever entered, as typed."""
    return raw_ledger.select("ticker").filter(F.col("ticker").isNotNull()).distinct()


def active_currencies(raw_ledger: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Non-base currencies, as typed, of (ticker, currency) pairs held long.

    The base test is exact, so a lower-case `eur` is still fetched."""
    return (
        raw_ledger.groupBy("ticker", "currency_code")
        .agg(F.sum("amount").alias("net"))
        .filter(_open_long(F.col("net")))
        .filter(F.col("currency_code") != F.lit(base))
        .select("currency_code")
        .distinct()
    )
