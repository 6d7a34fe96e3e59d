"""Seven hand-checkable rows through landing, bronze, silver and gold."""

from decimal import Decimal

from pyspark.sql import functions as F

from brokerlake.operators import gold
from brokerlake.plans.bronze_load import incremental_bronze_load, read_bronze
from brokerlake.plans.silver_load import published_views, silver_load
from brokerlake.sources.lake import Lake
from exports import T0, golden_folder, rules_df


def test_golden_rows(spark, scratch):
    landing = golden_folder(scratch / "landing")
    lake = Lake(spark, str(scratch / "lake"))
    result = incremental_bronze_load(spark, str(landing), lake, T0)
    assert result.rows_loaded == 7
    bronze = read_bronze(lake).orderBy("bronze_raw_id").collect()
    assert [r.bronze_raw_id for r in bronze] == list(range(1, 8))
    assert [r.konto for r in bronze] == ["K1", "K1", "K1", "K1", "K1", "K2", "K1"]
    assert bronze[4].datum == "2024-02-01" and bronze[4].resultat == "-99,77"
    assert all(r.loaded_at == T0 for r in bronze)

    counts = {r.table_name: r.rows for r in silver_load(spark, lake, rules_df(spark)).collect()}
    assert counts == {"stg_transactions": 7, "dim_instrument": 3, "fact_trades": 5, "fact_cash_movements": 2}
    views = published_views(lake)
    dim = [tuple(r) for r in views["dim_instrument"].orderBy("instrument_key")
           .select("instrument_key", "instrument_name", "asset", "direction", "issuer").collect()]
    assert dim == [
        (1, "BULL GULD X5 ALFA", "Gold", "Long", "Alfa"),
        (2, "BOLAG 2", None, None, None),
        (3, "BEAR OLJA X5 ZZ", "Oil", "Short", None),
    ]
    monthly = gold.gold_monthly_performance(views["fact_trades"]).orderBy("account", "month").collect()
    assert [tuple(r) for r in monthly] == [
        ("K1", "SEK", "2024-01", 3, 1, 1, Decimal("157.00"), Decimal("18.00")),
        ("K1", "SEK", "2024-02", 1, 1, 0, Decimal("-99.77"), Decimal("1.00")),
        ("K2", "SEK", "2024-02", 1, 0, 0, Decimal("0.00"), Decimal("0.00")),
    ]
    staged = views["stg_transactions"].where(F.col("bronze_raw_id") == 5).first()
    assert staged.price == Decimal("190.1234") and staged.amount == Decimal("1900.23")
