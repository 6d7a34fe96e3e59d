"""Month-end values read their trades once."""

from __future__ import annotations

import datetime as dt

from brokerlake.operators.holdings import month_end_portfolio_value


def test_trades_are_read_once(spark, scratch):
    path = str(scratch / "trades")
    rows = [("K1", 1, dt.date(2024, 1, 5), 10, 2.0), ("K1", 1, dt.date(2024, 3, 5), -10, 3.0)]
    spark.createDataFrame(rows, "account string, instrument_key long, transaction_date date, quantity int, price double").write.parquet(path)
    dim = spark.createDataFrame([(1, "SEK")], "instrument_key long, instrument_currency string")
    values = month_end_portfolio_value(spark.read.parquet(path), dim)
    assert [(r.month, r.long_value) for r in values.orderBy("month").collect()] == [("2024-01", 20.0)]
    assert not any(path in name for name in values.inputFiles())  # the report goes on with stored rows
