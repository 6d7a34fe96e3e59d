"""Exact round trip: values written by a standard CSV writer come back unchanged from the scan."""

import csv
import io
import random

from brokerlake.schemas import HEADER_NAMES, NULL_TOKENS, RAW_COLUMNS
from brokerlake.sources import landing

ALPHABET = list("abcXYZ019 ;\"'\r\n,.-åäöÅÄÖéü€") + ["\r\n", '""', ";;"]


def random_value(rng: random.Random) -> str:
    while True:
        v = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 12)))
        if v not in NULL_TOKENS:
            return v


def test_round_trip(spark, scratch):
    rng = random.Random(20240301)
    rows = [[random_value(rng) for _ in HEADER_NAMES] for _ in range(400)]
    for line_end, name in (("\r\n", "crlf.csv"), ("\n", "lf.csv")):
        buf = io.StringIO()
        writer = csv.writer(buf, delimiter=";", quotechar='"', lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
        writer.writerow(HEADER_NAMES)
        writer.writerows(rows)
        (scratch / "in").mkdir(exist_ok=True)
        (scratch / "in" / name).write_bytes(buf.getvalue().encode("utf-8"))
    parsed = landing.parse_files(spark, landing.list_landing(spark, str(scratch / "in")))
    assert parsed.unreadable.count() == 0
    got = landing.explode_rows(parsed).orderBy("source_file", "row_in_file").collect()
    for name in ("crlf.csv", "lf.csv"):
        back = [[r[c] for c in RAW_COLUMNS] for r in got if r.source_file == name]
        assert back == rows, name
