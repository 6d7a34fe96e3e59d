"""Silver load: staging, instrument dimension and both facts, published together or not at all.

Each run processes the committed bronze batches that no committed silver batch covers yet. After
bronze rows were edited or withdrawn it processes all of bronze anew, because instrument keys follow
the order in which instruments first appear, and replaces silver in the same commit. A run
writes, in order, the staged rows, the newly seen instruments (insert-only, keys continuing), the
trade facts and the cash-movement facts, all under one silver batch id, and then appends one record
to the silver commit log. Readers see only committed silver batches, so a failure at any point
leaves the published silver unchanged, and the next run writes a fresh attempt of the same batch
beside the abandoned one.

Every table is written once and read back, so each step reads stored Parquet rather than
recomputing its inputs, and the lineage of a load never grows beyond one step. A staging
constraint violation raises inside the staging write, before anything is published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brokerlake.operators import model
from brokerlake.operators.staging import stage_transactions
from brokerlake.plans.bronze_load import read_bronze, read_ledger
from brokerlake.schemas import (
    DIM_INSTRUMENT_COLUMNS, FACT_CASH_COLUMNS, FACT_TRADE_COLUMNS, STAGING_SCHEMA,
)
from brokerlake.sources.lake import BRONZE, CHANGE, COMPACT, LOAD, SILVER, Lake

SILVER_TABLES = ["stg_transactions", "dim_instrument", "fact_trades", "fact_cash_movements"]


def _schema_of(names: list[str], source: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, source[n], True) for n in names])


_STAGING_TYPES = {f.name: f.dataType for f in STAGING_SCHEMA.fields}
_TYPES = {**_STAGING_TYPES, "instrument_key": T.LongType(), "asset": T.StringType(), "direction": T.StringType(),
          "issuer": T.StringType()}
TABLE_SCHEMAS = {
    "stg_transactions": STAGING_SCHEMA,
    "dim_instrument": _schema_of(DIM_INSTRUMENT_COLUMNS, _TYPES),
    "fact_trades": _schema_of(FACT_TRADE_COLUMNS, _TYPES),
    "fact_cash_movements": _schema_of(FACT_CASH_COLUMNS, _TYPES),
}


def read_silver(lake: Lake, table: str, batch_ids: list[int] | None = None) -> DataFrame:
    schema = TABLE_SCHEMAS[table]
    return lake.read(SILVER, table, schema, batch_ids).select(*schema.fieldNames())


def pending_work(lake: Lake) -> tuple[list[int], bool]:
    """Bronze batches to process, and whether silver must be built anew from all of them."""
    done = max((c["bronze_through"] for c in lake.commits(SILVER)), default=-1)
    new = [c for c in lake.commits(BRONZE) if c["batch_id"] > done]
    # Batches that only hold processed rows in other files.
    merged = {c["batch_id"] for c in new if c["kind"] == COMPACT and all(r["batch_id"] <= done for r in c["replaces"])}
    live = sorted(lake.live(BRONZE, "transactions"))
    if done >= 0 and any(c["kind"] == CHANGE for c in new):
        return live, True
    return [b for b in live if b > done and b not in merged], False


def pending_bronze_batches(lake: Lake) -> list[int]:
    """Committed bronze batches whose rows no committed silver batch has processed."""
    return pending_work(lake)[0]


def silver_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row count of each published silver table, from the commit log."""
    rows = [(t, lake.total(SILVER, t, t)) for t in SILVER_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def _processed(lake: Lake, batches: list[int]) -> dict:
    """What the log tells of the bronze rows in some batches: files, rows and load times."""
    records = [c for c in lake.commits(BRONZE) if c["batch_id"] in batches]
    files = records[0]["source_files"] if len(records) == 1 else None
    if files is None:
        files = read_ledger(lake, batches).select("source_file").distinct().count()
    first, last = ([c[k] for c in records if c[k]] for k in ("first_loaded_at", "last_loaded_at"))
    return {"source_files": files, "source_rows": sum(c["rows"] for c in records),
            "first_loaded_at": min(first, default=None), "last_loaded_at": max(last, default=None)}


def silver_load(
    spark: SparkSession,
    lake: Lake,
    rules: DataFrame,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load pending bronze batches into silver; returns each published table's row count.

    `on_table_written` is called with each table name after its rows are written and before the
    commit, for progress reporting.
    """
    lake.refresh()
    pending, anew = pending_work(lake)
    if not pending:
        return silver_counts(spark, lake)
    batch_id = lake.next_batch_id(SILVER)
    lake.begin(SILVER, batch_id)
    notify = on_table_written or (lambda _name: None)

    counts: dict[str, int] = {}
    counts["stg_transactions"] = lake.write(
        SILVER, "stg_transactions", stage_transactions(read_bronze(lake, pending).drop("batch_id")), batch_id
    )
    notify("stg_transactions")
    staged = read_silver(lake, "stg_transactions", [batch_id])

    kept = [] if anew else list(lake.live(SILVER, "dim_instrument"))
    existing = read_silver(lake, "dim_instrument", kept)
    n_existing = 0 if anew else lake.total(SILVER, "dim_instrument", "dim_instrument")
    new_keys = model.dim_instrument_upsert(existing, staged, rules, n_existing)
    counts["dim_instrument"] = lake.write(SILVER, "dim_instrument", new_keys, batch_id)
    notify("dim_instrument")
    dim = read_silver(lake, "dim_instrument", [*kept, batch_id])

    counts["fact_trades"] = lake.write(SILVER, "fact_trades", model.fact_trades(staged, dim), batch_id)
    notify("fact_trades")
    counts["fact_cash_movements"] = lake.write(SILVER, "fact_cash_movements", model.fact_cash_movements(staged), batch_id)
    notify("fact_cash_movements")

    lake.commit(SILVER, {
        "batch_id": batch_id, "bronze_through": max(lake.committed_ids(BRONZE)), **counts, **_processed(lake, pending),
        "kind": CHANGE if anew else LOAD, "replaces": lake.replaced(SILVER, SILVER_TABLES) if anew else None,
    })
    return silver_counts(spark, lake)


def published_views(lake: Lake) -> dict[str, DataFrame]:
    """The published silver tables, for reports that read a stored lake."""
    return {t: read_silver(lake, t) for t in SILVER_TABLES}


def assert_silver_laws(lake: Lake) -> None:
    """Staging holds every bronze row, and the two facts split staging exactly."""
    counts = {t: lake.total(SILVER, t, t) for t in SILVER_TABLES}
    if counts["stg_transactions"] != lake.total(BRONZE, "transactions", "rows"):
        raise AssertionError("staging does not hold every bronze row")
    if counts["fact_trades"] + counts["fact_cash_movements"] != counts["stg_transactions"]:
        raise AssertionError("the facts do not split staging")
