"""Small hand-made broker exports for the tests; every value in them is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

HEADER = ("Datum;Konto;Typ av transaktion;Värdepapper/beskrivning;Antal;Kurs;Belopp;Transaktionsvaluta;"
          "Courtage;Valutakurs;Instrumentvaluta;ISIN;Resultat")
SWAPPED = ("Konto;Datum;Typ av transaktion;Värdepapper/beskrivning;Antal;Kurs;Belopp;Transaktionsvaluta;"
           "Courtage;Valutakurs;Instrumentvaluta;ISIN;Resultat")

GOLDEN_A = [
    HEADER,
    "2024-01-02;K1;Insättning;;;;10000;SEK;;;;;",
    "2024-01-03;K1;Köp;BULL GULD X5 ALFA;100;12,5;-1259;SEK;9;;SEK;XX0000000001;",
    "2024-01-10;K1;Sälj;BULL GULD X5 ALFA;-100;14,25;1416;SEK;9;;SEK;XX0000000001;157",
    "2024-01-15;K1;Köp;BOLAG 2;10;200;-2000;SEK;-;;SEK;XX0000000002;",
]
GOLDEN_B = [
    SWAPPED,
    "K1;2024-02-01;Sälj;BOLAG 2;-10;190,1234;1900,23;SEK;1;;SEK;XX0000000002;-99,77",
    "K2;2024-02-05;Köp;BEAR OLJA X5 ZZ;5;3,1;-162,75;SEK;-;10,5;USD;XX0000000003;",
    "K1;2024-02-20;Uttag;;;;-500;SEK;;;;;",
]

# (attribute, priority, pattern, value)
RULES = [
    ("direction", 1, "BULL", "Long"), ("direction", 2, "BEAR", "Short"),
    ("asset", 1, "GULD", "Gold"), ("asset", 2, "OLJA", "Oil"), ("asset", 3, "SILVER", "Silver"),
    ("asset", 4, "INDEX", "Index"),
    ("issuer", 1, "ALFA", "Alfa"), ("issuer", 2, "BETA", "Beta"), ("issuer", 3, "GAMMA", "Gamma"),
]

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def write_export(folder: Path, name: str, lines: list[str] | None = None, *, data: bytes | None = None,
                 bom: bool = False, crlf: bool = False) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    if data is None:
        end = "\r\n" if crlf else "\n"
        text = "".join(line + end for line in (lines or []))
        data = ("﻿" if bom else "").encode() + text.encode("utf-8")
    path.write_bytes(data)
    return path


def golden_folder(folder: Path) -> Path:
    write_export(folder, "a_2024-01.csv", GOLDEN_A, bom=True, crlf=True)
    write_export(folder, "b_2024-02.csv", GOLDEN_B)
    return folder


def rules_df(spark):
    return spark.createDataFrame(RULES, "attribute string, priority int, pattern string, value string")


def touch_old(path: Path, days: int = 3650) -> None:
    old = (dt.datetime.now() - dt.timedelta(days=days)).timestamp()
    os.utime(path, (old, old))
