"""Staging: clean raw bronze text into the typed staging table.

One output row per bronze row, repeats kept. Text is trimmed and '' or '-' become NULL; numbers
and dates that do not parse become NULL; values that parse but do not fit their column are
constraint violations that fail the job, because silently truncating money would be worse than
stopping. The same violation predicates feed `staging_constraint_report`, so the report and the
guard can never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.ids import with_dense_ids
from brokerlake.functions.numbers import NUMBER_PATTERN, number_text, parse_date, parsed_number, too_wide, wide_number
from brokerlake.functions.text import clean_text, trim_space
from brokerlake.schemas import STAGING_COLUMNS, TEXT_WIDTHS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
PRICE_LIMIT = 1_000_000
MONEY_LIMIT = 100_000_000

# Staged text column -> bronze column it comes from.
TEXT_SOURCES = {
    "account": "konto",
    "transaction_type": "typ_av_transaktion",
    "instrument_name": "vardepapper_beskrivning",
    "transaction_currency": "transaktionsvaluta",
    "instrument_currency": "instrumentvaluta",
    "isin": "isin",
}
# Staged money column -> bronze column.
MONEY_SOURCES = {"amount": "belopp", "fee": "courtage", "result": "resultat"}
# Bronze columns that staging parses as numbers or dates.
PARSED_COLUMNS = ["datum", "antal", "kurs", "belopp", "courtage", "resultat"]


NUMBER_SOURCES = {"quantity": "antal", "price": "kurs", **MONEY_SOURCES}


def parse_fields(bronze: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """First step of staging: every raw field cleaned or parsed once.

    Later steps refer to these columns instead of repeating the parsing expressions, which keeps
    the generated code small and evaluates each regular expression once per field.
    """
    numbers = []
    for name, src in NUMBER_SOURCES.items():
        t = number_text(F.col(src))
        ok = t.rlike(NUMBER_PATTERN)
        numbers += [
            F.when(ok, parsed_number(t)).alias(f"_d_{name}"),
            ok.alias(f"_ok_{name}"),
        ]
    return bronze.select(
        *[c for c in ("bronze_raw_id",) if c in bronze.columns],
        "source_file", "loaded_at",
        parse_date(F.col("datum")).alias("transaction_date"),
        *[clean_text(F.col(src)).alias(name) for name, src in TEXT_SOURCES.items()],
        *numbers,
        *[c.alias(name) for name, c in (more or {}).items()],
    )


def _wide(name: str) -> Column:
    """True when a field is a number too large for any column (more than 22 integer digits)."""
    return F.col(f"_ok_{name}") & F.col(f"_d_{name}").isNull()


def _truncated(name: str) -> Column:
    d = F.col(f"_d_{name}")
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))


def _money_violation(name: str) -> Column:
    return _wide(name) | (F.abs(F.round(F.col(f"_d_{name}"), 2)) >= MONEY_LIMIT)


def constraint_rules_parsed() -> dict[str, Column]:
    """Rule name -> predicate over `parse_fields` output, true when a row breaks that constraint."""
    rules: dict[str, Column] = {}
    for name in TEXT_SOURCES:
        rules[f"{name}_width"] = F.length(F.col(name)) > TEXT_WIDTHS[name]
    rules["source_file_width"] = F.length(trim_space(F.col("source_file"))) > TEXT_WIDTHS["source_file"]
    rules["source_file_null"] = F.col("source_file").isNull()
    rules["loaded_at_null"] = F.col("loaded_at").isNull()
    q = _truncated("quantity")
    rules["quantity_range"] = _wide("quantity") | (q < INT_MIN) | (q > INT_MAX)
    rules["price_range"] = _wide("price") | (F.abs(F.round(F.col("_d_price"), 4)) >= PRICE_LIMIT)
    rules["money_range"] = _money_violation("amount") | _money_violation("fee") | _money_violation("result")
    return {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}


def _guard(value: Column, broken: Column, rule: str) -> Column:
    return F.when(broken, F.raise_error(F.lit(f"staging constraint violated: {rule}"))).otherwise(value)


def ensure_row_ids(bronze: DataFrame) -> DataFrame:
    """Bronze rows keep their stored ids; a raw table without them is numbered 1..N."""
    if "bronze_raw_id" in bronze.columns:
        return bronze
    return with_dense_ids(bronze, "bronze_raw_id")


def stage_transactions(bronze: DataFrame, enforce: bool = True, with_ids: bool = True, more: dict[str, Column] | None = None) -> DataFrame:
    """Typed staging rows for every bronze row; fails on a constraint violation when `enforce`.

    Without `with_ids`, rows of a raw table without stored ids get NULL ids, which spares the
    numbering job for reports that never read them. `more` names further columns to add, as
    expressions over the bronze row.
    """
    if with_ids:
        b = ensure_row_ids(bronze)
    elif "bronze_raw_id" not in bronze.columns:
        b = bronze.withColumn("bronze_raw_id", F.lit(None).cast("bigint"))
    else:
        b = bronze
    parsed = parse_fields(b, more)
    rules = constraint_rules_parsed()

    def guarded(value: Column, rule: str) -> Column:
        return _guard(value, rules[rule], rule) if enforce else value

    texts = {name: guarded(F.col(name), f"{name}_width") for name in TEXT_SOURCES}
    money = {
        name: guarded(F.round(F.col(f"_d_{name}"), 2), "money_range").cast("decimal(10,2)") for name in MONEY_SOURCES
    }
    cols = {
        "stg_transaction_id": F.col("bronze_raw_id").cast("bigint"),
        "bronze_raw_id": F.col("bronze_raw_id").cast("bigint"),
        "transaction_date": F.col("transaction_date"),
        **texts,
        "quantity": guarded(_truncated("quantity"), "quantity_range").cast("int"),
        "price": guarded(F.round(F.col("_d_price"), 4), "price_range").cast("decimal(10,4)"),
        **money,
        "source_file": guarded(guarded(F.col("source_file"), "source_file_width"), "source_file_null"),
        "loaded_at": guarded(F.col("loaded_at").cast("timestamp_ntz"), "loaded_at_null"),
    }
    return parsed.select(*[cols[c].alias(c) for c in STAGING_COLUMNS], *(more or {}))


def staging_constraint_report(bronze: DataFrame) -> DataFrame:
    """One row per staging constraint with the number of bronze rows that break it, zeros kept."""
    rules = constraint_rules_parsed()
    counts = parse_fields(bronze).agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)").select(
        "rule", F.col("violations").cast("bigint")
    )


def parse_failure_report(bronze: DataFrame) -> DataFrame:
    """Per loaded file and parsed column, values staging could not parse: count and least example."""
    parsed = {
        "datum": parse_date(F.col("datum")),
        "antal": wide_number(F.col("antal")),
        "kurs": wide_number(F.col("kurs")),
        "belopp": wide_number(F.col("belopp")),
        "courtage": wide_number(F.col("courtage")),
        "resultat": wide_number(F.col("resultat")),
    }
    structs = []
    for name in PARSED_COLUMNS:
        text = trim_space(F.col(name))
        failed = text.isNotNull() & ~text.isin("", "-") & parsed[name].isNull() & ~too_wide(F.col(name))
        structs.append(F.when(failed, F.struct(F.lit(name).alias("column_name"), text.alias("text"))))
    failures = (
        bronze.where(F.col("source_file").isNotNull())
        .select("source_file", F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("f"))
        .select("source_file", "f.column_name", "f.text")
    )
    return failures.groupBy("source_file", "column_name").agg(
        F.count(F.lit(1)).alias("failures"), F.min("text").alias("example")
    )




# DuckDB SQL stating the staged values of every bronze row (ids left out), used by tests as an
# independent statement of the staging rules.
STAGED_ROWS_SQL = r"""
staged AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(datum, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(regexp_replace(datum, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DATE) END AS transaction_date,
    NULLIF(NULLIF(regexp_replace(konto, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS account,
    NULLIF(NULLIF(regexp_replace(typ_av_transaktion, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS transaction_type,
    NULLIF(NULLIF(regexp_replace(vardepapper_beskrivning, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS instrument_name,
    CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(antal, '[ \x{00A0}]', '', 'g'), '-?[0-9]+([.,][0-9]+)?')
         THEN TRY_CAST(replace(regexp_replace(antal, '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(38,16)) END) AS INTEGER) AS quantity,
    CAST(round(CASE WHEN regexp_full_match(regexp_replace(kurs, '[ \x{00A0}]', '', 'g'), '-?[0-9]+([.,][0-9]+)?')
         THEN TRY_CAST(replace(regexp_replace(kurs, '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(38,16)) END, 4) AS DECIMAL(10,4)) AS price,
    CAST(round(CASE WHEN regexp_full_match(regexp_replace(belopp, '[ \x{00A0}]', '', 'g'), '-?[0-9]+([.,][0-9]+)?')
         THEN TRY_CAST(replace(regexp_replace(belopp, '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(38,16)) END, 2) AS DECIMAL(10,2)) AS amount,
    NULLIF(NULLIF(regexp_replace(transaktionsvaluta, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS transaction_currency,
    CAST(round(CASE WHEN regexp_full_match(regexp_replace(courtage, '[ \x{00A0}]', '', 'g'), '-?[0-9]+([.,][0-9]+)?')
         THEN TRY_CAST(replace(regexp_replace(courtage, '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(38,16)) END, 2) AS DECIMAL(10,2)) AS fee,
    NULLIF(NULLIF(regexp_replace(instrumentvaluta, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS instrument_currency,
    NULLIF(NULLIF(regexp_replace(isin, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''), '-') AS isin,
    CAST(round(CASE WHEN regexp_full_match(regexp_replace(resultat, '[ \x{00A0}]', '', 'g'), '-?[0-9]+([.,][0-9]+)?')
         THEN TRY_CAST(replace(regexp_replace(resultat, '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(38,16)) END, 2) AS DECIMAL(10,2)) AS result,
    round(CASE WHEN regexp_full_match(regexp_replace(valutakurs, '[ \x{00A0}]', '', 'g'), '-?[0-9]+([.,][0-9]+)?')
         THEN TRY_CAST(replace(regexp_replace(valutakurs, '[ \x{00A0}]', '', 'g'), ',', '.') AS DECIMAL(38,16)) END, 4) AS fx_rate,
    source_file,
    loaded_at
  FROM bronze_transactions
),
staged_trades AS (
  SELECT * FROM staged
  WHERE nfc_normalize(upper(regexp_replace(transaction_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) IN ('KÖP', 'SÄLJ')
)
"""
