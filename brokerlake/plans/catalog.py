"""Names for a stored lake: databases `bronze`, `silver` and `gold` in the session's catalog.

Each table is a catalog view over the batches that the lake's commit log names, so queries see every
table of a load or none of it. Views live as long as the catalog: with a metastore, every later
session and application reads them; without one, `register_layers` sets them up again from the log.
Gold reports are stored tables, updated by `refresh_reports` and `update_changed_reports`. `register_views` offers the same tables
as temporary views of one session, with gold reports computed when read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlake.operators import gold, model
from brokerlake.plans.bronze_load import FILES_SCHEMA, read_bronze, read_ledger
from brokerlake.plans.full_load import run_full_load
from brokerlake.plans.gold_tables import report_schemas, stored_query, update_gold
from brokerlake.plans.silver_load import SILVER_TABLES, TABLE_SCHEMAS, read_silver, silver_load
from brokerlake.schemas import BRONZE_SCHEMA
from brokerlake.sources.lake import BRONZE, GOLD, SILVER, Lake

STORED = {BRONZE: {"transactions": BRONZE_SCHEMA, "files": FILES_SCHEMA}, SILVER: {t: TABLE_SCHEMAS[t] for t in SILVER_TABLES}}


def _name(spark: SparkSession, layer: str, table: str, query: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS {query}")


def _table_query(lake: Lake, layer: str, table: str, schema: T.StructType) -> str:
    """SQL text that reads one table from its current batches."""
    path, live = lake.path(layer, table), lake.live(layer, table)
    if live and lake.exists(path):
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        batches, attempts = ", ".join(map(str, live)), ", ".join(f"'{a}'" for a in live.values())
        return f"SELECT {columns} FROM parquet.`{path}` WHERE batch_id IN ({batches}) AND attempt IN ({attempts})"
    return "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema) + " WHERE false"


def register_layers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Create the databases and views of all layers, keeping stored data; returns layer, table_name, rows.

    Gold reports appear once they have been refreshed.
    """
    lake.refresh()
    names = []
    for layer, tables in STORED.items():
        for table, schema in tables.items():
            _name(spark, layer, table, _table_query(lake, layer, table, schema))
            column = table if layer == SILVER else "rows" if table == "transactions" else "files"
            names.append((layer, table, lake.total(layer, table, column)))
    if lake.commits(GOLD):
        for table, schema in report_schemas(lake).items():
            _name(spark, GOLD, table, stored_query(lake, table, schema))
            names.append((GOLD, table, spark.table(f"{GOLD}.{table}").count()))
    return spark.createDataFrame(names, "layer string, table_name string, rows long")


def refresh_reports(spark: SparkSession, landing_folder: str, lake: Lake, rules: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Load new exports, update silver and gold, and name all tables; returns their row counts.

    Any failure is raised again; what was committed before it stays.
    """
    run_full_load(spark, landing_folder, lake, rules, loaded_at)
    update_gold(lake)
    return register_layers(spark, lake)


def update_changed_reports(spark: SparkSession, lake: Lake, rules: DataFrame) -> DataFrame:
    """Bring silver in line with the loads since the last time, then the stored reports, and name all tables.

    Returns per report how many of its rows were added, changed and left as they were.
    """
    silver_load(spark, lake, rules)
    counts = update_gold(lake)
    register_layers(spark, lake)
    return counts


GOLD_VIEWS = ["gold_monthly_performance", "gold_instrument_performance", "gold_weekly_performance"]


def register_views(spark: SparkSession, lake: Lake) -> DataFrame:
    """Register the committed lake tables and gold views; returns layer, view and row count
    (NULL for gold views, which are computed when read)."""
    lake.refresh()
    views = {"bronze_transactions": (BRONZE, read_bronze(lake)), "bronze_files": (BRONZE, read_ledger(lake))}
    views.update({t: (SILVER, read_silver(lake, t)) for t in SILVER_TABLES})
    for name, (_layer, df) in views.items():
        df.createOrReplaceTempView(name)
    trades, dim = views["fact_trades"][1], views["dim_instrument"][1]
    calendar = model.dim_date(spark, *model.DEFAULT_CALENDAR)
    gold.gold_monthly_performance(trades).createOrReplaceTempView("gold_monthly_performance")
    gold.gold_instrument_performance(trades, dim).createOrReplaceTempView("gold_instrument_performance")
    gold.gold_weekly_performance(trades, calendar).createOrReplaceTempView("gold_weekly_performance")
    bronze_rows, bronze_files = lake.total(BRONZE, "transactions", "rows"), lake.total(BRONZE, "files", "files")
    silver = {t: lake.total(SILVER, t, t) for t in SILVER_TABLES}
    rows = [(BRONZE, "bronze_transactions", int(bronze_rows)), (BRONZE, "bronze_files", int(bronze_files))]
    rows += [(SILVER, t, int(n)) for t, n in silver.items()]
    rows += [("gold", v, None) for v in GOLD_VIEWS]
    return spark.createDataFrame(rows, "layer string, view string, rows bigint")
