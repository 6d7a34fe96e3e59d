"""Upkeep of a stored lake: its load history, and merging the small files that loads leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerlake.plans.bronze_load import FILES_SCHEMA, last_row_id
from brokerlake.plans.silver_load import SILVER_TABLES, TABLE_SCHEMAS
from brokerlake.schemas import BRONZE_SCHEMA
from brokerlake.sources.lake import BRONZE, COMPACT, LOAD, SILVER, Lake

TARGET_BYTES = 128 << 20


def load_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per committed load in commit order over both layers, from the commit logs.

    A silver load counts the bronze rows that it was the first to process. Commits that only change,
    withdraw or merge stored rows aren't loads.
    """
    lake.refresh()
    loads = [(c["committed_at"], layer, c) for layer in (BRONZE, SILVER) for c in lake.commits(layer) if c["kind"] in (None, LOAD)]
    rows = [
        (number, layer, c["source_files"], c["source_rows"], c["first_loaded_at"], c["last_loaded_at"], at)
        for number, (at, layer, c) in enumerate(sorted(loads, key=lambda x: x[:2]), 1)
    ]
    return spark.createDataFrame(
        rows, "load_no long, layer string, files long, rows long, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz, committed_at timestamp_ntz"
    )


def _small(lake: Lake, layer: str, table: str, among, target: int) -> list[int]:
    """Batches whose small files would fit in fewer ones; large files stay, so settled data isn't rewritten."""
    sizes = {b: s for b, s in lake.data_files(layer, table).items() if among(b) and s and sum(s) < len(s) * target / 2}
    return list(sizes) if sum(map(len, sizes.values())) > _wanted(sizes, target) else []


def _wanted(sizes: dict[int, list[int]], target: int) -> int:
    return max(1, -(-sum(map(sum, sizes.values())) // target))


def _rewrite(lake: Lake, layer: str, table: str, schema, batches: list[int], batch_id: int, target: int) -> int:
    sizes = {b: s for b, s in lake.data_files(layer, table).items() if b in batches}
    return lake.write(layer, table, lake.read(layer, table, schema, batches).coalesce(_wanted(sizes, target)), batch_id)


def compact_lake(spark: SparkSession, lake: Lake, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge small data files of bronze and silver; returns each table's rows and file counts.

    Rows, ids, ledger and history stay the same. Bronze rows that silver hasn't processed yet keep
    their own batches, so the next silver load finds them.
    """
    lake.refresh()
    tables = [(BRONZE, "transactions", "rows"), *[(SILVER, t, t) for t in SILVER_TABLES]]
    before = [sum(map(len, lake.data_files(layer, table).values())) for layer, table, _ in tables]
    through = max((c["bronze_through"] for c in lake.commits(SILVER)), default=-1)
    # The ledger moves with its rows, so that both name the same batches.
    batches = _small(lake, BRONZE, "transactions", lambda b: b <= through, target_bytes)
    if batches:
        batch_id = lake.next_batch_id(BRONZE)
        lake.begin(BRONZE, batch_id)
        n_rows, n_files = (_rewrite(lake, BRONZE, t, s, batches, batch_id, target_bytes) for t, s in (("transactions", BRONZE_SCHEMA), ("files", FILES_SCHEMA)))
        lake.commit(BRONZE, {"batch_id": batch_id, "kind": COMPACT, "rows": n_rows, "files": n_files, "last_row_id": last_row_id(lake),
                             "replaces": lake.replaced(BRONZE, ["transactions", "files"], batches)})
    small = {t: _small(lake, SILVER, t, lambda b: True, target_bytes) for t in SILVER_TABLES}
    if any(small.values()):
        batch_id = lake.next_batch_id(SILVER)
        lake.begin(SILVER, batch_id)
        counts = {t: _rewrite(lake, SILVER, t, TABLE_SCHEMAS[t], ids, batch_id, target_bytes) if ids else 0 for t, ids in small.items()}
        replaces = [r for t, ids in small.items() for r in lake.replaced(SILVER, [t], ids)]
        lake.commit(SILVER, {"batch_id": batch_id, "kind": COMPACT, "bronze_through": through, "replaces": replaces, **counts})
    rows = [
        (table, lake.total(layer, table, column), b, sum(map(len, lake.data_files(layer, table).values())))
        for (layer, table, column), b in zip(tables, before, strict=True)
    ]
    return spark.createDataFrame(rows, "table_name string, rows long, files_before long, files_after long")
