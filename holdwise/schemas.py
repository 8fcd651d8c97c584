"""Fixed schemas. Raw tables are read with these, never inferred, so an
empty or all-integer batch cannot change a table's types."""

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DoubleType(), T.TimestampType()
LONG, DATE, FLAG, BYTES = T.LongType(), T.DateType(), T.BooleanType(), T.BinaryType()


def table(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


TRADE_LEDGER = T.StructType([
    T.StructField("trade_date", S),
    T.StructField("ticker", S),
    T.StructField("trade_price", D),
    T.StructField("currency_code", S),
    T.StructField("amount", D),
    T.StructField("loaded_at", TS),
])
LEDGER_ENTERED = ["trade_date", "ticker", "trade_price", "currency_code", "amount"]

PRICE_QUOTES = T.StructType([
    T.StructField("dates", S), T.StructField("tickers", S), T.StructField("price", D),
])
FX_QUOTES = T.StructType([
    T.StructField("dates", S), T.StructField("currency_code", S), T.StructField("rate", D),
])
ASSET_CATALOG = T.StructType([
    T.StructField("tickers", S), T.StructField("asset_name", S), T.StructField("exchange_code", S),
])
RESPONSES = T.StructType([
    T.StructField("request_key", S), T.StructField("fetched_at", TS), T.StructField("body", S),
])
REJECTS = T.StructType([
    T.StructField("source", S), T.StructField("request_key", S),
    T.StructField("fetched_at", TS), T.StructField("body", S),
])

RAW_SCHEMAS = {
    "trade_ledger": TRADE_LEDGER,
    "price_quotes": PRICE_QUOTES,
    "fx_quotes": FX_QUOTES,
    "asset_catalog": ASSET_CATALOG,
    "price_responses": RESPONSES,
    "metadata_responses": RESPONSES,
    "fx_responses": RESPONSES,
}

SNAPSHOT_MEASURES = [
    "cumulative_amount", "market_value", "market_value_base",
    "cumulative_cost", "cumulative_cost_base", "market_value_on_cost_currency",
]
