"""Exports read in splits of a few hundred bytes, compared with Python's own CSV reader."""

import csv
import io
import random

import pytest

from brokerlake.schemas import HEADER_NAMES, RAW_COLUMNS
from brokerlake.sources import landing
from exports import HEADER, write_export


@pytest.fixture()
def tiny_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def python_rows(text):
    """Data rows as the csv module reads them, padded, with empty fields as None."""
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r and (len(r) > 1 or r[0].strip())]
    return [[v or None for v in r] + [None] * (len(HEADER_NAMES) - len(r)) for r in rows[1:]]


def scan(spark, folder):
    parsed = landing.parse_files(spark, landing.list_landing(spark, str(folder)))
    found = {}
    for r in landing.explode_rows(parsed).orderBy("source_file", "row_in_file").collect():
        found.setdefault(r.source_file, []).append(r)
    assert all([r.row_in_file for r in rows] == list(range(1, len(rows) + 1)) for rows in found.values())
    return {name: [[r[c] for c in RAW_COLUMNS] for r in rows] for name, rows in found.items()}, dict(parsed.unreadable.collect())


def random_text(rng, spread):
    """Made-up rows: plain, quoted, quoted over several lines, with text after the quote, blank or short."""
    plain = lambda: rng.choice(["a", "12,5", "x y", 'in"ner', "", "åäö"])
    long = lambda: '"' + rng.choice(["b;b", 'say ""hi""', "", "one\ntwo", "\n\n;\n", ";" * 40 + "\r\n" + "q" * 300]) + '"' + rng.choice(["", "tail", ' t"t'])
    lines = [HEADER]
    for _ in range(120):
        kind = rng.random()
        if kind < 0.05:
            lines.append(rng.choice(["", "  "]))
        else:
            lines.append(";".join(long() if spread and rng.random() < 0.1 else plain() for _ in range(13 if kind < 0.9 else 4)))
    return "\n".join(lines) + rng.choice(["", "\n", "\n\n"])


def test_equals_python_csv(spark, scratch, tiny_splits):
    rng, texts = random.Random(8), {}
    for i in range(8):
        texts[f"f{i}.csv"] = random_text(rng, spread=i % 2)
        write_export(scratch / "in", f"f{i}.csv", data=texts[f"f{i}.csv"].encode())
    found, unreadable = scan(spark, scratch / "in")
    assert unreadable == {}
    for name, text in texts.items():
        assert found[name] == python_rows(text), name


def test_reasons_over_split_borders(spark, scratch, tiny_splits):
    row = "2024-01-03;K1;Köp;" + "x" * 60 + ";1;1;1;SEK;;;SEK;XX;"
    quoted = row.replace("x" * 60, '"' + "y;\n" * 400 + '"')
    rows = [row] * 30
    files = {
        "good.csv": [HEADER, *rows, quoted, *rows], "open.csv": [HEADER, *rows, quoted, row.replace("K1", '"K1'), *rows],
        "wide.csv": [HEADER, quoted, *rows, quoted + ";more", row], "blank.csv": [" " * 50] * 60, "late.csv": [""] * 900 + [HEADER, row],
    }
    for name, lines in files.items():
        write_export(scratch / "in", name, lines)
    write_export(scratch / "in", "bytes.csv", data="\n".join([HEADER, quoted, *rows]).encode() + b"\xff")
    found, unreadable = scan(spark, scratch / "in")
    assert unreadable == {"open.csv": "quote", "wide.csv": "fields", "blank.csv": "empty", "bytes.csv": "encoding"}
    assert {name: len(rows) for name, rows in found.items()} == {"good.csv": 61, "late.csv": 1}
    assert found["good.csv"][30][3] == "y;\n" * 400
