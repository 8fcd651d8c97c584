"""Matching rows that belong together without an exact key: mistyped tickers
and ledger lines that undo each other."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.columns import strip_ws

# ---- tickers


def _without_one(text: str) -> Column:
    """The text itself and every text that lacks one of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(text), F.transform(places, lambda i: F.overlay(F.col(text), F.lit(""), i, F.lit(1)))))


def orphan_ticker_matches(orphans: DataFrame, meta: DataFrame) -> DataFrame:
    """For each traded ticker without metadata, the catalog ticker within one
    inserted, removed or replaced character, how many edits it takes (0 or 1)
    and how many catalog tickers are as near; the first of them is given.

    Two texts within one edit still agree after at most one character is taken
    out of each, so both sides are joined on those shorter forms. No ticker is
    compared with the whole catalog."""
    typed = orphans.select("ticker", F.upper(strip_ws("ticker")).alias("text"))
    known = meta.filter("ticker IS NOT NULL").select(F.col("ticker").alias("match")).distinct()
    near = (
        typed.withColumn("form", F.explode(_without_one("text")))
        .join(known.withColumn("form", F.explode(_without_one("match"))), "form")
        .withColumn("edits", F.levenshtein("text", "match", 1)).filter("edits >= 0")
        .groupBy("ticker", "match").agg(F.first("edits").alias("edits"))
        .groupBy("ticker", "edits").agg(F.min("match").alias("matched_ticker"), F.count(F.lit(1)).alias("candidates"))
        .groupBy("ticker").agg(F.min(F.struct("edits", "matched_ticker", "candidates")).alias("best"))
    )
    return orphans.select("ticker", "trades").join(near, "ticker", "left").select(
        "ticker", "trades", "best.matched_ticker", F.col("best.edits").cast("long").alias("edits"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"))


# ---- cancelled lines

LINE = ["ticker", "currency_code", "trade_price", "size"]


def _pairs(days: list[dict], within: int) -> Iterator[tuple[dt.date, dt.date, int]]:
    """(purchase day, sale day, pairs): the earliest purchase and the earliest
    sale left are a pair if they are near enough; if not, the earlier one stays alone."""
    buys, sales = ([[day["date"], day[side]] for day in days if day[side]] for side in ("bought", "sold"))
    b = s = 0
    while b < len(buys) and s < len(sales):
        apart = (sales[s][0] - buys[b][0]).days
        if abs(apart) > within:
            b, s = (b + 1, s) if apart > 0 else (b, s + 1)
            continue
        count = min(buys[b][1], sales[s][1])
        yield buys[b][0], sales[s][0], count
        buys[b][1] -= count
        sales[s][1] -= count
        b, s = b + (buys[b][1] == 0), s + (sales[s][1] == 0)


def cancelled_lines(trades: DataFrame, within: int = 7) -> DataFrame:
    """Pairs of a purchase and a sale of equal ticker, currency, price and
    quantity at most ``within`` days apart, each line in one pair at most.

    Equal lines of a day are counted first, so a line entered a million times
    is one entry. A gap of more than ``within`` days ends a chain, as no pair
    spans it; only chains with lines of both kinds are matched, in one row each."""
    size = F.abs("amount")
    days = (
        trades.filter("amount != 0").withColumns({"ticker": strip_ws("ticker"), "size": size})
        .groupBy(*LINE, "date").agg(F.count_if(F.col("amount") > 0).alias("bought"), F.count_if(F.col("amount") < 0).alias("sold"))
    )
    by_day = Window.partitionBy(*LINE).orderBy("date")
    starts = F.coalesce(F.datediff("date", F.lag("date").over(by_day)) > within, F.lit(True))
    chains = (
        days.withColumn("starts", starts.cast("int")).withColumn("chain", F.sum("starts").over(by_day))
        .groupBy(*LINE, "chain")
        .agg(F.array_sort(F.collect_list(F.struct("date", "bought", "sold"))).alias("days"), F.sum("bought").alias("bought"), F.sum("sold").alias("sold"))
        .filter("bought > 0 AND sold > 0").select(*LINE, "days")
    )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *pair) for row, days in enumerate(batch["days"].to_pylist()) for pair in _pairs(days, within)]
            rows, bought, sold, pairs = zip(*found) if found else [()] * 4
            own = batch.select(LINE).take(pa.array(rows, pa.int64()))
            yield pa.record_batch([*own.columns, pa.array(bought, pa.date32()), pa.array(sold, pa.date32()), pa.array(pairs, pa.int32())],
                                  names=[*LINE, "purchase_date", "sale_date", "pairs"])

    matched = chains.mapInArrow(match, "ticker string, currency_code string, trade_price double, size double, purchase_date date, sale_date date, pairs int")
    return matched.select("ticker", "currency_code", "trade_price", F.col("size").alias("amount"), "purchase_date", "sale_date",
                          F.explode(F.sequence(F.lit(1), "pairs")).alias("pair")).drop("pair")
