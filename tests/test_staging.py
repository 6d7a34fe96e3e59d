"""Staging rules on rows made up for the tests, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brokerlake.operators.staging import staging_constraint_report, stage_transactions
from brokerlake.schemas import RAW_COLUMNS

T0 = dt.datetime(2024, 3, 1, 12, 0)


def bronze(spark, rows):
    """rows: dicts of raw fields; the rest are NULL."""
    full = [("f.csv", *[r.get(c) for c in RAW_COLUMNS], T0) for r in rows]
    cols = ", ".join(["source_file string", *[f"{c} string" for c in RAW_COLUMNS], "loaded_at timestamp_ntz"])
    return spark.createDataFrame(full, cols)


@pytest.mark.parametrize(
    "text, expected",
    [("1 234,5", Decimal("1234.50")), ("1,005", Decimal("1.01")), ("-", None), ("abc", None),
     ("1.234,50", None), ("-2,005", Decimal("-2.01")), ("12 345", Decimal("12345.00")), (" 7 ", Decimal("7.00")),
     ("1 000,25", Decimal("1000.25")), ("", None), (None, None), ("+5", None), (",5", None), ("5,", None)],
)
def test_amounts(spark, text, expected):
    row = stage_transactions(bronze(spark, [{"belopp": text}])).first()
    assert row.amount == expected


@pytest.mark.parametrize("text, expected", [("10.0", 10), ("-2,7", -2), ("237,6225", 237), ("x", None)])
def test_quantities(spark, text, expected):
    assert stage_transactions(bronze(spark, [{"antal": text}])).first().quantity == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2024-02-29", dt.date(2024, 2, 29)), ("2024-02-30", None), ("2024", None), ("20230612", None),
     (" 2023-06-12 ", dt.date(2023, 6, 12)), ("2023-6-12", None)],
)
def test_dates(spark, text, expected):
    assert stage_transactions(bronze(spark, [{"datum": text}])).first().transaction_date == expected


def test_text_is_trimmed_but_kept(spark):
    row = stage_transactions(bronze(spark, [{"konto": " 007 ", "typ_av_transaktion": "  köp ", "isin": "-"}])).first()
    assert row.account == "007" and row.transaction_type == "köp" and row.isin is None


def test_ids_are_dense(spark):
    staged = stage_transactions(bronze(spark, [{"konto": str(i)} for i in range(50)]).repartition(3))
    ids = sorted(r.stg_transaction_id for r in staged.collect())
    assert ids == list(range(1, 51))


def test_constraint_report_and_failure(spark):
    rows = [{"konto": "A" * 51}, {"belopp": "100000000"}, {"kurs": "999999,99995"}, {"antal": "3000000000"},
            {"belopp": "abc"}, {"transaktionsvaluta": "SEKX"}]
    b = bronze(spark, rows)
    report = {r.rule: r.violations for r in staging_constraint_report(b).collect()}
    assert report["account_width"] == 1 and report["money_range"] == 1 and report["price_range"] == 1
    assert report["quantity_range"] == 1 and report["transaction_currency_width"] == 1
    assert report["source_file_null"] == 0 and len(report) == 12
    with pytest.raises(Exception, match="staging constraint violated"):
        stage_transactions(b).collect()


def test_trade_test_ignores_case_space_and_composition(spark):
    from brokerlake.operators.model import cash_rows, trade_rows

    types = ["Ko\u0308p", " KÖP ", "köp", "Sa\u0308lj", "sälj", "Kop", None, "Utdelning"]
    staged = stage_transactions(bronze(spark, [{"typ_av_transaktion": t} for t in types]))
    assert trade_rows(staged).count() == 5
    assert cash_rows(staged).count() == 3
    assert cash_rows(staged).where(F.col("transaction_type").isNull()).count() == 1
