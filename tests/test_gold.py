from brokerlake.operators.gold import GOLD_MONTHLY_PERFORMANCE_SQL
from brokerlake.plans import table_queries as q
from helpers import as_bag, duck, rows_of


def test_monthly_matches_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    got = rows_of(q.gold_monthly_performance(spark, str(folder)))
    want = duck(GOLD_MONTHLY_PERFORMANCE_SQL, folder)
    assert as_bag(got) == as_bag(want)


def test_monthly_on_odd_rows(spark, data_dir):
    folder = data_dir / "odd"
    got = rows_of(q.gold_monthly_performance(spark, str(folder)))
    want = duck(GOLD_MONTHLY_PERFORMANCE_SQL, folder)
    assert as_bag(got) == as_bag(want)
