"""Changes to rows that a lake already holds: edited files, withdrawn loads, new classification rules.

Each change is one commit that replaces whole batches. It rewrites only the batches that hold affected
rows; readers see the old rows until the commit and the new ones after it. Silver then follows in a
commit of its own. A run that stops in between is finished by the next silver load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.operators.model import classify_names
from brokerlake.plans.bronze_load import (
    FILES_SCHEMA, MissingColumnsError, compare_loaded, last_row_id, missing_everywhere, numbered_rows, read_bronze, read_ledger,
)
from brokerlake.plans.silver_load import SILVER_TABLES, read_silver, silver_load
from brokerlake.schemas import BRONZE_COLUMNS, DIM_INSTRUMENT_COLUMNS, RAW_COLUMNS, RULE_ATTRIBUTES
from brokerlake.sources.lake import BRONZE, CHANGE, SILVER, Lake
from brokerlake.sources.scratch import stored

BRONZE_TABLES = ["transactions", "files"]


def reload_edited_files(spark: SparkSession, landing_folder: str, lake: Lake, rules: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Replace the bronze rows of loaded files whose landing content changed, and bring silver in line.

    Returns the replacing rows: source_file, row_in_file and the 13 export columns. If all edited
    files lack the same export column, nothing changes and an error is raised. New files aren't
    loaded. An edited file that now has only a header loses its rows and leaves the ledger.
    """
    lake.refresh()
    parsed, compared = compare_loaded(spark, landing_folder, lake)
    names = stored(compared.where("changed").select("source_file"))
    edited = parsed.with_files(stored(parsed.files.join(names, "source_file", "left_semi")))
    rows = numbered_rows(edited, last_row_id(lake) + 1, loaded_at, "source_file")
    missing = missing_everywhere(edited)
    if missing:
        raise MissingColumnsError(missing)
    holding = lake.read(BRONZE, "files", FILES_SCHEMA).join(names, "source_file", "left_semi").select("batch_id").distinct()
    batches = sorted(r.batch_id for r in holding.collect())
    if batches:
        new = stored(rows)
        totals = edited.readable.agg(F.sum("rows").alias("rows"), F.count_if(F.col("rows") > 0).alias("files")).first()
        kept = read_bronze(lake, batches).join(names, "source_file", "left_anti")
        batch_id = lake.next_batch_id(BRONZE)
        lake.begin(BRONZE, batch_id)
        n_rows = lake.write(BRONZE, "transactions", kept.select(*BRONZE_COLUMNS).unionByName(new.select(*BRONZE_COLUMNS)), batch_id)
        ledger = read_ledger(lake, batches).join(names, "source_file", "left_anti").unionByName(
            edited.readable.where("rows > 0").select("source_file", "rows", F.lit(loaded_at).cast("timestamp_ntz").alias("first_loaded_at"))
        )
        n_files = lake.write(BRONZE, "files", ledger, batch_id)
        lake.commit(BRONZE, {
            "batch_id": batch_id, "kind": CHANGE, "loaded_at": loaded_at, "files": n_files, "rows": n_rows,
            "last_row_id": last_row_id(lake) + totals.rows, "replaces": lake.replaced(BRONZE, BRONZE_TABLES, batches),
            "source_files": totals.files, "source_rows": totals.rows, "first_loaded_at": loaded_at, "last_loaded_at": loaded_at,
        })
        rows = new
    silver_load(spark, lake, rules)
    return rows.select("source_file", "row_in_file", *RAW_COLUMNS)


def withdraw_load(spark: SparkSession, lake: Lake, rules: DataFrame, batch_id: int) -> DataFrame:
    """Take back one bronze load: its rows leave bronze, silver and reports, and its files are new again.

    Returns each table's row count before and after. A load that was never made, or is withdrawn
    already, changes nothing. One whose rows were merged with those of others can't be told apart
    any more and raises an error.
    """
    lake.refresh()
    tables = [(BRONZE, "transactions", "rows"), *[(SILVER, t, t) for t in SILVER_TABLES]]
    before = [lake.total(*t) for t in tables]
    if batch_id in lake.live(BRONZE, "transactions"):
        lake.begin(BRONZE, lake.next_batch_id(BRONZE))
        lake.commit(BRONZE, {
            "batch_id": lake.next_batch_id(BRONZE), "kind": CHANGE, "files": 0, "rows": 0, "last_row_id": last_row_id(lake),
            "replaces": lake.replaced(BRONZE, BRONZE_TABLES, [batch_id]),
        })
    elif any(r["batch_id"] == batch_id and c["rows"] for c in lake.commits(BRONZE) for r in c["replaces"] or []):
        raise ValueError(f"the rows of load {batch_id} were stored anew together with others")
    silver_load(spark, lake, rules)
    rows = [(name, b, lake.total(layer, name, column)) for (layer, name, column), b in zip(tables, before, strict=True)]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def reclassify_dimension(lake: Lake, rules: DataFrame) -> DataFrame:
    """Give every stored instrument its asset, direction and issuer anew, keeping its key.

    Returns the rows that changed, as they are now. Gold reports show them without reloading facts.
    """
    lake.refresh()
    dim = read_silver(lake, "dim_instrument")
    classes = classify_names(dim.where("instrument_name IS NOT NULL").select("instrument_name").distinct(), rules)
    same = F.lit(True)
    for name in RULE_ATTRIBUTES:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    renewed = stored(dim.alias("old").join(classes.alias("new"), "instrument_name", "left").select(
        *[F.col(f"new.{c}" if c in RULE_ATTRIBUTES else c if c == "instrument_name" else f"old.{c}").alias(c) for c in DIM_INSTRUMENT_COLUMNS],
        (~same).alias("changed"),
    ))
    if renewed.where("changed").limit(1).count():
        batch_id = lake.next_batch_id(SILVER)
        lake.begin(SILVER, batch_id)
        n = lake.write(SILVER, "dim_instrument", renewed.drop("changed"), batch_id)
        counts = dict.fromkeys(SILVER_TABLES, 0) | {"dim_instrument": n}
        lake.commit(SILVER, {
            "batch_id": batch_id, "kind": CHANGE, "bronze_through": max(c["bronze_through"] for c in lake.commits(SILVER)),
            "replaces": lake.replaced(SILVER, ["dim_instrument"]), **counts,
        })
    return renewed.where("changed").select("instrument_key", "instrument_name", *RULE_ATTRIBUTES)
