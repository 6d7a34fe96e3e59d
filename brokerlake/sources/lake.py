"""The stored lake: Parquet tables partitioned by batch, with a commit log per layer.

Each attempt at a change writes its rows into a fresh `batch_id=<n>/attempt=<id>` folder of each
table it touches and then appends one record, naming the batch and the attempt, to the layer's
commit log. Readers only see committed attempts, so a change is visible in all its tables at once or
not at all, and a retry after a failure writes a new attempt beside the abandoned one instead of
deleting anything.

A record may also name batches of a table that it replaces. Readers leave those out from then on, so
rows are edited, withdrawn or merged into larger files in one commit as well. Files of replaced
batches stay where they are, for readers that began earlier; expire them with the store's own rules.

The log is tiny (one row per change) and also carries the row totals that the next load needs, so no
load ever counts a stored table. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# What a commit did: added rows, changed rows, or stored the same rows in other files.
LOAD, CHANGE, COMPACT = "load", "change", "compact"

# Every record also tells what it replaces and which bronze rows it first brought in or processed.
_SHARED_FIELDS = [
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("kind", T.StringType(), True),
    T.StructField("replaces", T.ArrayType(T.StructType([T.StructField("table", T.StringType()), T.StructField("batch_id", T.LongType())])), True),
    T.StructField("source_files", T.LongType(), True),
    T.StructField("source_rows", T.LongType(), True),
    T.StructField("first_loaded_at", T.TimestampNTZType(), True),
    T.StructField("last_loaded_at", T.TimestampNTZType(), True),
]

COMMIT_SCHEMAS: dict[str, T.StructType] = {
    BRONZE: T.StructType(
        [
            T.StructField("batch_id", T.LongType(), False),
            T.StructField("attempt", T.StringType(), False),
            T.StructField("loaded_at", T.TimestampNTZType(), True),
            T.StructField("files", T.LongType(), False),
            T.StructField("rows", T.LongType(), False),
            T.StructField("last_row_id", T.LongType(), True),
            *_SHARED_FIELDS,
        ]
    ),
    SILVER: T.StructType(
        [
            T.StructField("batch_id", T.LongType(), False),
            T.StructField("attempt", T.StringType(), False),
            T.StructField("bronze_through", T.LongType(), False),
            T.StructField("stg_transactions", T.LongType(), False),
            T.StructField("dim_instrument", T.LongType(), False),
            T.StructField("fact_trades", T.LongType(), False),
            T.StructField("fact_cash_movements", T.LongType(), False),
            *_SHARED_FIELDS,
        ]
    ),
    GOLD: T.StructType(
        [
            T.StructField("batch_id", T.LongType(), False),
            T.StructField("attempt", T.StringType(), False),
            T.StructField("silver_through", T.LongType(), False),
            *_SHARED_FIELDS,
        ]
    ),
}


class Lake:
    """Tables under `root`/<layer>/<table>/batch_id=<n>/attempt=<id>, and `root`/<layer>/_commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[tuple[str, int], str] = {}
        self._commits: dict[str, list[dict]] = {}

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def commits(self, layer: str) -> list[dict]:
        """The layer's commit records in batch order. A log that exists but cannot be read raises.

        Records are kept after the first read and refreshed by this object's own commits (one
        writer at a time); each job calls `refresh` at its start to read the log afresh.
        """
        if layer not in self._commits:
            log = self.path(layer, "_commits")
            rows = self.spark.read.schema(COMMIT_SCHEMAS[layer]).parquet(log).collect() if self.exists(log) else []
            self._commits[layer] = sorted((r.asDict(True) for r in rows), key=lambda r: r["batch_id"])
        return list(self._commits[layer])

    def refresh(self) -> None:
        self._commits.clear()

    def committed_ids(self, layer: str) -> list[int]:
        return [c["batch_id"] for c in self.commits(layer)]

    def live(self, layer: str, table: str) -> dict[int, str]:
        """The batches that hold a table's rows now, with their attempts."""
        batches: dict[int, str] = {}
        for record in self.commits(layer):
            for old in record["replaces"] or []:
                if old["table"] == table:
                    batches.pop(old["batch_id"], None)
            batches[record["batch_id"]] = record["attempt"]
        return batches

    def total(self, layer: str, table: str, column: str) -> int:
        """Sum of a row total of the log over the batches that hold `table` now."""
        live = self.live(layer, table)
        return int(sum(c[column] for c in self.commits(layer) if c["batch_id"] in live))

    def replaced(self, layer: str, tables: list[str], batch_ids: list[int] | None = None) -> list[dict]:
        """A commit's `replaces` entry for all rows of some tables, or for their rows of some batches."""
        return [{"table": t, "batch_id": b} for t in tables for b in (self.live(layer, t) if batch_ids is None else batch_ids)]

    def data_files(self, layer: str, table: str) -> dict[int, list[int]]:
        """Sizes of the data files that readers of a table use, by batch."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        sizes: dict[int, list[int]] = {}
        for batch, attempt in self.live(layer, table).items():
            folder = f"{self.path(layer, table)}/batch_id={batch}/attempt={attempt}"
            if self.exists(folder):
                path = hadoop(folder)
                found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
                sizes[batch] = [f.getLen() for f in found if f.getPath().getName().endswith(".parquet")]
        return sizes

    def begin(self, layer: str, batch_id: int) -> str:
        """Start a new attempt at a batch; its writes go to a folder no earlier attempt used."""
        self._attempts[(layer, batch_id)] = "a" + uuid.uuid4().hex
        return self._attempts[(layer, batch_id)]

    def attempt(self, layer: str, batch_id: int) -> str:
        """The current attempt at a batch (started on first use)."""
        key = (layer, batch_id)
        return self._attempts[key] if key in self._attempts else self.begin(layer, batch_id)

    def read(self, layer: str, table: str, schema: T.StructType, batch_ids: list[int] | None = None) -> DataFrame:
        """A table's rows now, or those of the given batches (committed, else this run's attempt)."""
        committed = {c["batch_id"]: c["attempt"] for c in self.commits(layer)}
        ids = list(self.live(layer, table)) if batch_ids is None else batch_ids
        attempts = [committed.get(b) or self._attempts.get((layer, b)) for b in ids]
        attempts = [a for a in attempts if a]
        full = T.StructType(
            [*schema.fields, T.StructField("batch_id", T.LongType(), True), T.StructField("attempt", T.StringType(), True)]
        )
        path = self.path(layer, table)
        if not attempts or not self.exists(path):
            return self.spark.createDataFrame([], full).drop("attempt")
        rows = self.spark.read.schema(full).parquet(path)
        return rows.where(F.col("batch_id").isin(ids) & F.col("attempt").isin(attempts)).drop("attempt")

    def write(self, layer: str, table: str, df: DataFrame, batch_id: int) -> int:
        """Write one batch of a table into this run's attempt folder; invisible until committed.

        Returns the number of rows written, counted during the write itself.
        """
        folder = f"{self.path(layer, table)}/batch_id={batch_id}/attempt={self.attempt(layer, batch_id)}"
        written = Observation(f"{layer}_{table}_{batch_id}")
        counted = df.drop("batch_id", "attempt").observe(written, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("append").parquet(folder)
        return int(written.get.get("rows", 0))

    def commit(self, layer: str, record: dict) -> None:
        """Make a batch visible by appending its record, with this run's attempt, to the layer's log."""
        schema = COMMIT_SCHEMAS[layer]
        rec = {"kind": LOAD, **record, "attempt": self.attempt(layer, record["batch_id"]), "committed_at": dt.datetime.now()}
        row = {f.name: rec.get(f.name) for f in schema.fields}
        before = self.commits(layer)
        one = self.spark.sparkContext.parallelize([tuple(row.values())], 1)
        self.spark.createDataFrame(one, schema).write.mode("append").parquet(self.path(layer, "_commits"))
        self._commits[layer] = sorted([*before, row], key=lambda r: r["batch_id"])

    def next_batch_id(self, layer: str) -> int:
        ids = self.committed_ids(layer)
        return (max(ids) + 1) if ids else 0
