"""Approximate aggregates stay within their stated bounds against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from brokerlake.operators.gold import month_of
from brokerlake.plans import table_queries as q


def test_distinct_instruments_within_bounds(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    trades = q.fact_trades(spark, folder).where(
        F.col("account").isNotNull() & F.col("transaction_date").isNotNull() & F.col("instrument_key").isNotNull()
    )
    exact = {(r[0], r[1]): r[2] for r in trades.groupBy("account", month_of("transaction_date"))
             .agg(F.count_distinct("instrument_key")).collect()}
    est = {(r.account, r.month): r.n_instruments_est for r in q.approx_distinct_instruments(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_within_rank_error(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    trades = q.fact_trades(spark, folder).where(
        F.col("account").isNotNull() & F.col("transaction_currency").isNotNull() & F.col("result").isNotNull()
    )
    groups = {}
    for r in trades.select("account", "transaction_currency", "result").collect():
        groups.setdefault((r.account, r.transaction_currency), []).append(r.result)
    for r in q.approx_result_quantiles(spark, folder).collect():
        values = sorted(groups[(r.account, r.transaction_currency)])
        n = len(values)
        assert r.n_closed == n
        for quantile, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(quantile * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_top_instruments_within_bounds(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    trades = q.fact_trades(spark, folder).where(F.col("instrument_key").isNotNull())
    exact = {r[0]: r[1] for r in trades.groupBy("instrument_key").count().collect()}
    total = sum(exact.values())
    got = {r.instrument_key: r.est_trades for r in q.approx_top_instruments(spark, folder).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * total} <= got.keys()
    assert all(exact[k] >= 0.009 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_classifier_held_out_accuracy(spark, data_dir):
    from brokerlake.operators.classifier import held_out_accuracy

    assert held_out_accuracy(q.dim_instrument(spark, str(data_dir / "sf0.01"))) >= 0.8
