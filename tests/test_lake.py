"""Commit protocol of the stored lake: all-or-nothing silver, resumable runs, durable ledger."""

import datetime as dt

import pytest

from brokerlake.plans.bronze_load import incremental_bronze_load
from brokerlake.plans.silver_load import  silver_counts, silver_load
from brokerlake.sources.lake import Lake
from exports import GOLDEN_A, T0, write_export


class Stop(RuntimeError):
    pass


def counts(spark, lake):
    return {r.table_name: r.rows for r in silver_counts(spark, lake).collect()}


def test_ledger_survives_a_new_session(spark, scratch):
    landing = scratch / "in"
    write_export(landing, "a.csv", GOLDEN_A)
    incremental_bronze_load(spark, str(landing), Lake(spark, str(scratch / "lake")), T0)
    other = spark.newSession()
    result = incremental_bronze_load(other, str(landing), Lake(other, str(scratch / "lake")), T0)
    assert result.rows_loaded == 0 and result.new_files == 0


def test_unreadable_log_stops_the_load(spark, scratch):
    landing = scratch / "in"
    write_export(landing, "a.csv", GOLDEN_A)
    lake = Lake(spark, str(scratch / "lake"))
    incremental_bronze_load(spark, str(landing), lake, T0)
    log = scratch / "lake" / "bronze" / "_commits"
    (log / "part-broken.parquet").write_bytes(b"not parquet")  # deliberately corrupted for the test
    with pytest.raises(Exception):
        incremental_bronze_load(spark, str(landing), lake, T0)
