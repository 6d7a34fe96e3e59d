"""Column definitions shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Header names of a broker transaction export, in export order, and the bronze column each one
# lands in.
EXPORT_COLUMNS: list[tuple[str, str]] = [
    ("Datum", "datum"),
    ("Konto", "konto"),
    ("Typ av transaktion", "typ_av_transaktion"),
    ("Värdepapper/beskrivning", "vardepapper_beskrivning"),
    ("Antal", "antal"),
    ("Kurs", "kurs"),
    ("Belopp", "belopp"),
    ("Transaktionsvaluta", "transaktionsvaluta"),
    ("Courtage", "courtage"),
    ("Valutakurs", "valutakurs"),
    ("Instrumentvaluta", "instrumentvaluta"),
    ("ISIN", "isin"),
    ("Resultat", "resultat"),
]

HEADER_NAMES: list[str] = [h for h, _ in EXPORT_COLUMNS]
RAW_COLUMNS: list[str] = [c for _, c in EXPORT_COLUMNS]

# Field values that count as missing, as a CSV export tool writes them.
NULL_TOKENS: list[str] = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Transaction types that are trades: buy and sell.
TRADE_TYPES: list[str] = ["Köp", "Sälj"]
BUY_TYPE, SELL_TYPE = TRADE_TYPES

BRONZE_COLUMNS: list[str] = ["bronze_raw_id", "source_file", *RAW_COLUMNS, "loaded_at"]

BRONZE_SCHEMA = T.StructType(
    [T.StructField("bronze_raw_id", T.LongType(), False), T.StructField("source_file", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType(), False)]
)

LANDING_COLUMNS: list[str] = ["source_file", *RAW_COLUMNS]

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("stg_transaction_id", T.LongType(), False),
        T.StructField("bronze_raw_id", T.LongType(), False),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("account", T.StringType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("instrument_name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price", T.DecimalType(10, 4), True),
        T.StructField("amount", T.DecimalType(10, 2), True),
        T.StructField("transaction_currency", T.StringType(), True),
        T.StructField("fee", T.DecimalType(10, 2), True),
        T.StructField("instrument_currency", T.StringType(), True),
        T.StructField("isin", T.StringType(), True),
        T.StructField("result", T.DecimalType(10, 2), True),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)
STAGING_COLUMNS: list[str] = STAGING_SCHEMA.fieldNames()

# Widths of the staging text columns, in characters.
TEXT_WIDTHS: dict[str, int] = {
    "account": 50,
    "transaction_type": 50,
    "instrument_name": 150,
    "transaction_currency": 3,
    "instrument_currency": 3,
    "isin": 12,
    "source_file": 255,
}

DIM_INSTRUMENT_COLUMNS: list[str] = [
    "instrument_key", "isin", "instrument_name", "instrument_currency", "asset", "direction", "issuer",
]

FACT_TRADE_COLUMNS: list[str] = [
    "stg_transaction_id", "transaction_date", "account", "instrument_key", "transaction_type",
    "quantity", "price", "amount", "fee", "result", "transaction_currency",
]

FACT_CASH_COLUMNS: list[str] = [
    "stg_transaction_id", "transaction_date", "account", "transaction_type", "amount", "transaction_currency",
]

RULE_ATTRIBUTES: list[str] = ["asset", "direction", "issuer"]

MONEY = T.DecimalType(20, 2)
