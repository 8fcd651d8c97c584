
from holdwise import schemas
from holdwise.sources.tables import ledger_scan, table_sql


def test_ledger_scan_reads_csv_exactly_as_entered(spark, scratch):
    path = f"{scratch}/ledger.csv"
    # A spreadsheet export made up for the test: padded and lower-case
    # values, a repeated line and an empty price.
    with open(path, "w") as f:
        f.write("trade_date,ticker,trade_price,currency_code,amount,loaded_at\n")
        f.write("2024.03.05., aaa,1.5,usd,2,2024-03-06T02:00:00.000Z\n")
        f.write("2024.03.05., aaa,1.5,usd,2,2024-03-06T02:00:00.000Z\n")
        f.write("2024-03-05,BBB,,EUR,-1,2024-03-06T02:00:00.000Z\n")
    rows = ledger_scan(spark, path, fmt="csv").collect()
    assert len(rows) == 3
    assert rows[0].ticker == " aaa" and rows[0].trade_date == "2024.03.05." and rows[0].amount == 2.0
    assert rows[2].trade_price is None
    assert ledger_scan(spark, path, fmt="csv").schema == schemas.TRADE_LEDGER


def test_empty_ledger_keeps_schema(spark, scratch):
    path = f"{scratch}/empty.csv"
    with open(path, "w") as f:
        f.write("trade_date,ticker,trade_price,currency_code,amount,loaded_at\n")
    df = ledger_scan(spark, path, fmt="csv")
    assert df.count() == 0 and df.schema == schemas.TRADE_LEDGER


def test_table_sql(spark, data_dir):
    n = table_sql(spark, f"{data_dir}/sf0.001", "SELECT count(*) AS n FROM trade_ledger",
                  ["trade_ledger"]).first().n
    assert n == spark.read.parquet(f"{data_dir}/sf0.001/trade_ledger.parquet").count()
