"""Changes to a stored lake: edited files, withdrawn loads, new rules, merged files, named layers.

All exports are made up for the tests.
"""

import datetime as dt

import pytest

from brokerlake.operators.quality import consolidate_exports
from brokerlake.plans.bronze_load import edited_file_report, incremental_bronze_load, load_listed_files, read_bronze
from brokerlake.plans.silver_load import published_views, silver_load
from brokerlake.schemas import RAW_COLUMNS
from brokerlake.sources.lake import BRONZE, Lake
from exports import GOLDEN_A, GOLDEN_B, HEADER, T0, write_export

HOUR = dt.timedelta(hours=1)


class Stop(RuntimeError):
    pass


def silver(lake):
    """Silver without row ids, instrument keys included."""
    views = published_views(lake)
    return {n: sorted((tuple(r) for r in v.drop("stg_transaction_id", "bronze_raw_id", "loaded_at").collect()), key=repr) for n, v in views.items()}


def rebuilt(spark, lake, scratch, rules):
    """Silver built at once over the lake's present bronze rows."""
    from brokerlake.plans.bronze_load import adopt_bronze

    other = Lake(spark, str(scratch / "other"))
    adopt_bronze(other, read_bronze(lake).drop("batch_id"))
    silver_load(spark, other, rules)
    return silver(other)


def test_listed_files_in_the_callers_order(spark, scratch):
    lake = Lake(spark, str(scratch / "lake"))
    a = write_export(scratch / "x", "same.csv", GOLDEN_A)
    b = write_export(scratch / "y z", "same.csv", GOLDEN_B)
    c = write_export(scratch / "x", "other.TXT", [HEADER, GOLDEN_A[1]])
    bad = write_export(scratch / "x", "bad.csv", data=b"\xff")
    listed = [str(p) for p in (b, c, scratch / "gone.csv", a, bad, b)]
    result = load_listed_files(spark, listed, lake, T0)
    assert dict(result.unreadable.collect()) == {"gone.csv": "absent", "bad.csv": "encoding"}
    rows = sorted(result.appended.collect())
    assert [r.bronze_raw_id for r in rows] == list(range(1, 12))
    assert [r.source_file for r in rows] == ["same.csv"] * 3 + ["other.TXT"] + ["same.csv"] * 7
    turned = load_listed_files(spark, listed[::-1], lake, T0).appended.drop("bronze_raw_id").collect()
    assert sorted(turned, key=repr) == sorted(result.appended.drop("bronze_raw_id").collect(), key=repr)
    assert len(lake.committed_ids(BRONZE)) == 2


def test_consolidated_rows(spark):
    first = ["2024-01-02", None] + ["x"] * 11
    other = [None, "2024-01-02"] + ["x"] * 11
    loads = [("b", first, 2), ("b", first, 2), ("a", first, 3), ("c", first, 1), ("c", first, 3), ("a", other, 5), ("b", other, 4), ("a", ["only"] * 13, 1)]
    schema = ", ".join(f"{c} string" for c in ("source_file", *RAW_COLUMNS)) + ", loaded_at timestamp_ntz"
    bronze = spark.createDataFrame([(f, *row, T0 + day * HOUR) for f, row, day in loads], schema)
    kept = consolidate_exports(bronze)
    # Two rows of the first kind are in b and in c; c was loaded first.
    assert sorted((r.source_file, r.datum, r.loaded_at) for r in kept.fillna("").collect()) == sorted(
        [("c", "2024-01-02", T0 + HOUR), ("c", "2024-01-02", T0 + 3 * HOUR), ("b", "", T0 + 4 * HOUR), ("a", "only", T0 + HOUR)])
    assert sorted(consolidate_exports(kept).collect(), key=repr) == sorted(kept.collect(), key=repr)
