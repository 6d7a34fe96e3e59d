"""Reports on repeated rows and overlapping exports: their results, and what they move between tasks."""

from __future__ import annotations

import contextlib
import io
import re

from brokerlake.operators import quality
from brokerlake.schemas import RAW_COLUMNS


def bronze(spark, rows: list[tuple]):
    """Bronze rows from (source_file, datum, konto); the other fields are null."""
    empty = (None,) * (len(RAW_COLUMNS) - 2)
    columns = ["source_file", "datum", "konto", *[c for c in RAW_COLUMNS if c not in ("datum", "konto")]]
    return spark.createDataFrame([(*r, *empty) for r in rows], ", ".join(f"{c} string" for c in columns))


def shuffled(df) -> list[str]:
    """The columns of each shuffle in the plan."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return re.findall(r"^\(\d+\) Exchange\s*\nInput \[\d+\]: (.*)$", text.getvalue(), re.M)


ROWS = [
    ("a.csv", "2024-01-01", None), ("b.csv", "2024-01-01", None), ("b.csv", "2024-01-01", None), (None, "2024-01-01", None),
    ("a.csv", None, "2024-01-01"), ("a.csv", "2024-01-02", "1"), ("b.csv", "2024-01-02", "1"), ("c.csv", "2024-01-02", "1"),
]


def test_overlapping_exports_moves_no_row_text(spark):
    pairs = quality.overlapping_exports(bronze(spark, ROWS))
    assert sorted(map(tuple, pairs.collect())) == [("a.csv", "b.csv", 2), ("a.csv", "c.csv", 1), ("b.csv", "c.csv", 1)]
    moved = shuffled(pairs)
    assert moved and not any("datum" in columns or re.search(r"\bv#", columns) for columns in moved)


def test_duplicate_rows_report_moves_rows_once(spark):
    groups = quality.duplicate_rows_report(bronze(spark, ROWS))
    found = groups.select("datum", "konto", "copies", "files").collect()
    assert sorted(map(tuple, found), key=str) == [("2024-01-01", None, 4, 2), ("2024-01-02", "1", 3, 3)]
    assert len(shuffled(groups)) == 1
