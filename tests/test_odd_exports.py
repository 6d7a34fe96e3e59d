"""Odd headers, numbers and arrivals; every file and row here is made up for the tests."""

from pyspark.sql import functions as F

from brokerlake.functions.ids import with_dense_ids
from brokerlake.functions.numbers import wide_number
from brokerlake.operators import model
from brokerlake.operators.quality import load_reconciliation
from brokerlake.operators.staging import stage_transactions
from brokerlake.plans.bronze_load import read_bronze
from brokerlake.schemas import RAW_COLUMNS
from brokerlake.sources import landing
from exports import HEADER, write_export

ROW = "2024-01-03;K1;Köp;BULL GULD X5 ALFA;100;12,5;-1259;SEK;9;;SEK;XX0000000001;"
NO_ISIN = HEADER.replace(";ISIN", "")
NO_ISIN_ROW = ROW.replace(";XX0000000001", "")


def raw_rows(spark, *changes):
    rows = [dict.fromkeys(RAW_COLUMNS) | c for c in changes]
    schema = ", ".join(f"{c} string" for c in ("source_file", *RAW_COLUMNS))
    return spark.createDataFrame([("f.csv", *(r[c] for c in RAW_COLUMNS)) for r in rows], schema).withColumn("loaded_at", F.lit("2024-03-01").cast("timestamp_ntz"))


def test_numbers_end_with_their_last_digit(spark):
    texts = ["123", "123\n", "5 ", "5\u0085", "1 234,5", "12,"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [None if v is None else float(v) for (v,) in df.select(wide_number(F.col("t"))).collect()] == [123.0, None, None, None, 1234.5, None]


def test_unnamed_column_and_quote_that_never_closes(spark, scratch):
    folder = scratch / "in"
    write_export(folder, "unnamed.csv", [NO_ISIN + ";", NO_ISIN_ROW + ";"])
    write_export(folder, "open.csv", ['"' + HEADER, ROW])
    parsed = landing.parse_files(spark, landing.list_landing(spark, str(folder)))
    report = landing.header_report(parsed.readable).first()
    assert (report.source_file, report.missing, report.extra) == ("unnamed.csv", ["ISIN"], [""])
    assert [tuple(r) for r in parsed.unreadable.collect()] == [("open.csv", "quote")]


def test_ids_are_dense_and_the_plan_does_not_grow(spark, scratch):
    size = {}
    for parts in (3, 40):
        path = str(scratch / f"rows-{parts}")
        spark.range(0, 400, 1, parts).write.parquet(path)
        df = with_dense_ids(spark.read.parquet(path), "n", 5)
        assert sorted(r.n for r in df.collect()) == list(range(5, 405))
        size[parts] = len(df._jdf.queryExecution().optimizedPlan().toString())
    assert abs(size[3] - size[40]) < 50


def test_trades_are_found_by_built_in_comparisons(spark):
    kinds = ["Köp", " köp ", "SÄLJ", "sälj", "Uttag", None]
    staged = stage_transactions(raw_rows(spark, *({"typ_av_transaktion": k} for k in kinds)), with_ids=False)
    trades = model.trade_rows(staged)
    assert trades.count() == 4 and "reflect" not in trades._jdf.queryExecution().toString()


def test_reconciliation_shows_a_lost_row(spark):
    bronze = raw_rows(spark, {"typ_av_transaktion": "Köp"}, {"typ_av_transaktion": "Uttag", "datum": "2023-02-30"})
    staged = stage_transactions(bronze, with_ids=False)
    whole, short = (load_reconciliation(bronze, s).first() for s in (staged, staged.where("transaction_type != 'Uttag'")))
    assert (whole.bronze_rows, whole.staged_rows, whole.trade_rows, whole.cash_rows, whole.null_dates) == (2, 2, 1, 1, 1)
    assert (short.bronze_rows, short.staged_rows) == (2, 1)
