"""Landing-folder discovery, parsing and bronze loads on files made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brokerlake.plans.bronze_load import MissingColumnsError, incremental_bronze_load, read_bronze
from brokerlake.sources import landing
from brokerlake.sources.lake import Lake
from exports import GOLDEN_A, HEADER, T0, touch_old, write_export

ROW = "2024-01-03;K1;Köp;BULL GULD X5 ALFA;100;12,5;-1259;SEK;9;;SEK;XX0000000001;"


def load(spark, folder, lake, at=T0):
    return incremental_bronze_load(spark, str(folder), lake, at)


def test_missing_or_empty_folder(spark, scratch):
    lake = Lake(spark, str(scratch / "lake"))
    assert landing.file_manifest(spark, str(scratch / "nowhere")).count() == 0
    assert load(spark, scratch / "nowhere", lake).rows_loaded == 0
    (scratch / "empty").mkdir()
    assert load(spark, scratch / "empty", lake).rows_loaded == 0


def test_only_root_csv_candidates(spark, scratch):
    folder = scratch / "in"
    for name in ["x.csv", "notes.txt", "UPPER.CSV", "_hidden.csv", ".dot.csv"]:
        write_export(folder, name, [HEADER, ROW])
    write_export(folder / "sub", "y.csv", [HEADER, ROW])
    assert sorted(r.source_file for r in landing.file_manifest(spark, str(folder)).collect()) == ["x.csv"]


def test_odd_names_and_sizes(spark, scratch):
    folder = scratch / "in"
    names = ["a b.csv", "x+y.csv", "p%q.csv", "k[1].csv", "överföring.csv", "avkastning 100%.csv"]
    for n in names:
        write_export(folder, n, [HEADER, ROW], bom=True, crlf=True)
    manifest = {r.source_file: r.length for r in landing.file_manifest(spark, str(folder)).collect()}
    expected_len = len("﻿".encode()) + len((HEADER + "\r\n" + ROW + "\r\n").encode())
    assert manifest == {n: expected_len for n in names}
    lake = Lake(spark, str(scratch / "lake"))
    assert load(spark, folder, lake).rows_loaded == len(names)
    assert sorted(r.source_file for r in read_bronze(lake).collect()) == sorted(names)
    assert load(spark, folder, lake).rows_loaded == 0


def test_unreadable_files_are_skipped_whole(spark, scratch):
    folder = scratch / "in"
    write_export(folder, "good.csv", [HEADER, ROW])
    write_export(folder, "zero.csv", data=b"")
    write_export(folder, "blank.csv", ["", "  "])
    write_export(folder, "latin.csv", data=(HEADER + "\n" + ROW + "\n").encode("latin-1"))
    write_export(folder, "quote.csv", [HEADER, '2024-01-03;"K1;Köp;X;1;1;1;SEK;;;SEK;XX;', ROW])
    write_export(folder, "fields.csv", [HEADER, ROW, ROW + ";extra"])
    write_export(folder, "header_only.csv", [HEADER])
    parsed = landing.parse_files(spark, landing.list_landing(spark, str(folder)))
    reasons = {r.source_file: r.reason for r in parsed.unreadable.collect()}
    assert reasons == {"zero.csv": "empty", "blank.csv": "empty", "latin.csv": "encoding",
                       "quote.csv": "quote", "fields.csv": "fields"}
    lake = Lake(spark, str(scratch / "lake"))
    result = load(spark, folder, lake)
    assert (result.new_files, result.rejected_files, result.rows_loaded) == (7, 5, 1)
    # Header-only and unreadable files never enter the ledger, so the next run sees them again.
    again = load(spark, folder, lake, T0 + dt.timedelta(hours=1))
    assert (again.new_files, again.rows_loaded) == (6, 0)


def test_parsing_rules(spark, scratch):
    folder = scratch / "in"
    lines = [
        "",
        HEADER + ";Kommentar",
        '2024-01-03;K1;Köp;"Fond ""Norr""; A";1;2;-3;SEK;;;SEK;XX1;;note',
        "",
        "2024-01-04;K1;Uttag",
        '2024-01-05;K2;Köp;"two',
        'lines";1;2;-3;NA;#N/A;NULL;SEK;XX2;;',
        "2024-01-06;K3;Köp;;1;2;-3;SEK;;;SEK;;",
    ]
    write_export(folder, "f.csv", lines, crlf=True)
    rows = landing.landing_scan(spark, str(folder)).collect()
    assert len(rows) == 4
    by_account = {r.konto: r for r in rows}
    assert by_account["K1"].vardepapper_beskrivning in ('Fond "Norr"; A', None)
    first = [r for r in rows if r.datum == "2024-01-03"][0]
    assert first.vardepapper_beskrivning == 'Fond "Norr"; A' and first.isin == "XX1"
    short = [r for r in rows if r.datum == "2024-01-04"][0]
    assert short.typ_av_transaktion == "Uttag" and short.belopp is None and short.resultat is None
    multi = by_account["K2"]
    assert multi.vardepapper_beskrivning == "two\r\nlines"
    assert multi.transaktionsvaluta is None and multi.courtage is None and multi.valutakurs is None
    header = landing.header_report(landing.parse_files(spark, landing.list_landing(spark, str(folder))).readable)
    h = header.first()
    assert h.missing == [] and h.extra == ["Kommentar"] and h.reordered is False


def test_reordered_columns_align_by_name(spark, scratch):
    folder = scratch / "in"
    write_export(folder, "a.csv", GOLDEN_A)
    swapped = ["Resultat;" + HEADER.rsplit(";", 1)[0], "157;" + GOLDEN_A[3].rsplit(";", 1)[0]]
    write_export(folder, "b.csv", swapped)
    rows = {r.source_file: r for r in landing.landing_scan(spark, str(folder)).where(F.col("resultat").isNotNull()).collect()}
    assert rows["a.csv"].asDict() | {"source_file": "b.csv"} == rows["b.csv"].asDict()
    report = {r.source_file: r.reordered for r in landing.header_report(
        landing.parse_files(spark, landing.list_landing(spark, str(folder))).readable).collect()}
    assert report == {"a.csv": False, "b.csv": True}


def test_missing_column_rules(spark, scratch):
    no_isin_header = HEADER.replace(";ISIN", "")
    no_isin_row = ROW.replace(";XX0000000001", "")
    alone = scratch / "alone"
    write_export(alone, "n.csv", [no_isin_header, no_isin_row])
    lake = Lake(spark, str(scratch / "lake"))
    with pytest.raises(MissingColumnsError, match="ISIN"):
        load(spark, alone, lake)
    assert lake.committed_ids("bronze") == []
    beside = scratch / "beside"
    write_export(beside, "n.csv", [no_isin_header, no_isin_row])
    write_export(beside, "m.csv", [HEADER, ROW])
    assert load(spark, beside, lake).rows_loaded == 2
    isins = {r.source_file: r.isin for r in read_bronze(lake).collect()}
    assert isins == {"n.csv": None, "m.csv": "XX0000000001"}


def test_names_decide_not_content(spark, scratch):
    folder = scratch / "in"
    write_export(folder, "a.csv", [HEADER, ROW])
    lake = Lake(spark, str(scratch / "lake"))
    assert load(spark, folder, lake).rows_loaded == 1
    write_export(folder, "a.csv", [HEADER, ROW, ROW])  # edited after loading: ignored
    write_export(folder, "copy.csv", [HEADER, ROW])  # the same bytes under a new name: loaded
    touch_old(folder / "copy.csv")
    result = load(spark, folder, lake, T0 + dt.timedelta(days=1))
    assert result.rows_loaded == 1
    ids = sorted(r.bronze_raw_id for r in read_bronze(lake).collect())
    assert ids == [1, 2]
