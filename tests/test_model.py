"""Classification rules and the instrument dimension on rows made up for the tests."""

import datetime as dt

from brokerlake.operators import model

T1, T2 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9)


def rules(spark, rows):
    return spark.createDataFrame(rows, "attribute string, priority int, pattern string, value string")


def staged(spark, rows):
    cols = ("transaction_type string, isin string, instrument_name string, instrument_currency string, "
            "loaded_at timestamp_ntz, source_file string")
    return spark.createDataFrame(rows, cols)


def test_word_rules(spark):
    r = rules(spark, [
        ("asset", 5, " guld ", "Gold"), ("asset", 5, "GULD", "Aurum"), ("asset", 1, "OLJA", "Oil"),
        ("direction", 1, "BULL", "Long"), ("issuer", 1, None, "Nobody"), ("asset", 9, "X5", "Lever"),
    ])
    names = spark.createDataFrame([("Bull guld x5",), ("BULLGULD",), ("olja-guld",), ("Köp",), ("",)], "instrument_name string")
    got = {row.instrument_name: (row.asset, row.direction, row.issuer) for row in model.classify_names(names, r).collect()}
    assert got["Bull guld x5"] == ("Aurum", "Long", None)   # equal priority: smallest value wins
    assert got["BULLGULD"] == (None, None, None)             # whole words only
    assert got["olja-guld"] == ("Oil", None, None)           # lowest priority wins
    assert got["Köp"] == (None, None, None) and got[""] == (None, None, None)
    conflicts = [tuple(x) for x in model.rule_conflicts(r).collect()]
    assert conflicts == [("asset", "GULD", ["Aurum", "Gold"], "Aurum")]


def test_dimension_first_rows_and_keys(spark):
    rows = [
        ("Köp", "ISIN1", "Name B", "SEK", T2, "b.csv"),
        ("Köp", "ISIN1", "Name A", "SEK", T2, "b.csv"),   # same load and file: least name wins
        ("Sälj", None, "Bare Name", None, T1, "z.csv"),    # no ISIN: the name is the key
        ("Köp", None, None, "SEK", T1, "a.csv"),           # no key at all: no entry
        ("Utdelning", "ISIN9", "Cash Row", "SEK", T1, "a.csv"),  # not a trade
        ("köp", "ISIN2", "Later", "USD", T2, "a.csv"),
        ("KÖP", "ISIN2", None, None, T1, None),            # NULL file sorts last within the load
        ("KÖP", "ISIN2", "Early", "EUR", T1, "c.csv"),
    ]
    dim = model.dim_instrument(staged(spark, rows), rules(spark, [("asset", 1, "NAME", "Named")]))
    got = [tuple(r) for r in dim.orderBy("instrument_key").collect()]
    assert got == [
        (1, "ISIN2", "Early", "EUR", None, None, None),
        (2, None, "Bare Name", None, "Named", None, None),
        (3, "ISIN1", "Name A", "SEK", "Named", None, None),
    ]


def test_upsert_never_changes_existing_rows(spark):
    r = rules(spark, [("asset", 1, "GULD", "Gold")])
    old = staged(spark, [("Köp", "I1", "GULD ETT", "SEK", T1, "a.csv")])
    new = staged(spark, [("Köp", "I1", "renamed", "USD", T2, "b.csv"), ("Sälj", "I2", "GULD TVÅ", "SEK", T2, "b.csv")])
    existing = model.dim_instrument(old, r)
    added = [tuple(x) for x in model.dim_instrument_upsert(existing, new, r, 1).collect()]
    assert added == [(2, "I2", "GULD TVÅ", "SEK", "Gold", None, None)]
    assert model.dim_instrument_upsert(existing.unionByName(model.dim_instrument_upsert(existing, new, r, 1)),
                                       new, r, 2).count() == 0
