"""Text helpers: white-space trimming and Unicode composition."""

from pyspark.sql import functions as F

from brokerlake.functions.text import is_trade, nfc, trade_side, trim_space, type_key


def test_composition_and_keys(spark):
    values = ["A\u030angstro\u0308m", "\u212b", "Ko\u0308p", "K\u00f6p", "plain", None, "a\u0308\u0301"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.k for r in df.select(nfc(F.col("s")).alias("k")).collect()]
    assert got == ["\u00c5ngstr\u00f6m", "\u00c5", "K\u00f6p", "K\u00f6p", "plain", None, "\u00e4\u0301"]
    keys = [r.k for r in df.select(type_key(F.col("s")).alias("k")).collect()]
    assert keys[2] == keys[3] == "K\u00d6P"


def test_trim_and_sides(spark):
    df = spark.createDataFrame([("  sälj\t",), (" KÖP　",), ("köpa",), (None,)], "s string")
    rows = df.select(trim_space(F.col("s")).alias("t"), trade_side(F.col("s")).alias("side"),
                     is_trade(F.col("s")).alias("trade")).collect()
    assert [r.t for r in rows] == ["sälj", "KÖP", "köpa", None]
    assert [r.side for r in rows] == ["sell", "buy", None, None]
    assert [r.trade for r in rows] == [True, True, False, False]
