"""A small hand-checked ledger (made up for the tests) with the odd rows
the jobs must handle: dotted dates, case variants, a padded catalog row, a
ticker without metadata, an EUR asset and a currency rated only later.
2026-05-01 is a Friday; valuation runs through 2026-05-05."""

import datetime as dt

from holdwise import schemas
from holdwise.sources.tables import RawTables

AS_OF = "2026-05-05"
LOADED = dt.datetime(2026, 5, 6, 2, 0)

LEDGER = [
    ("2026.05.01.", "aaa", 100.0, "usd", 10.0, LOADED),
    ("2026-05-04", "AAA", 120.0, "USD", -4.0, LOADED),
    ("2026-05-02", "BBB", 50.0, "EUR", 2.0, LOADED),
    ("2026-05-01", "CCC", 10.0, "GBP", 5.0, LOADED),
    ("2026-05-04", "CCC", 12.0, "GBP", -5.0, LOADED),
    ("2026-05-01", "ZZZ", 1.0, "USD", 1.0, LOADED),
]
PRICES = [
    ("2026-05-01T00:00:00.000Z", "aaa", 100.0),
    ("2026-05-01T00:00:00.000Z", "AAA", 100.0),
    ("2026-05-04T00:00:00.000Z", "AAA", 125.0),
    ("2026-05-04T00:00:00.000Z", "BBB", 55.0),
    ("2026-05-01T00:00:00.000Z", "CCC", 10.0),
    ("2026-05-04T00:00:00.000Z", "CCC", 12.0),
]
FX = [
    ("2026-05-01", "usd", 1.0),
    ("2026-05-01", "USD", 1.5),
    ("2026-05-04", "USD", 2.0),
    ("2026-05-04", "GBP", 0.5),
]
CATALOG = [
    (" aaa ", "Alpha Inc", " nyse"),
    ("BBB", "Beta SE", "XETRA"),
    ("CCC", "Gamma plc", "LSE"),
]


def raw_tables(spark, ledger=LEDGER, prices=PRICES, fx=FX, catalog=CATALOG) -> RawTables:
    return RawTables(
        ledger=spark.createDataFrame(ledger, schemas.TRADE_LEDGER),
        prices=spark.createDataFrame(prices, schemas.PRICE_QUOTES),
        fx=spark.createDataFrame(fx, schemas.FX_QUOTES),
        catalog=spark.createDataFrame(catalog, schemas.ASSET_CATALOG),
    )
