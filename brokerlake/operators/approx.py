"""Approximate aggregates with stated error bounds, all mergeable across partitions.

* Distinct instruments per account and month: DataSketches HLL sketches (`hll_sketch_agg`) with
  2^14 buckets, a relative standard error of about 0.8%, so a 5% bound is six standard errors.
  Small groups stay in the sketch's exact coupon modes and use little memory; large ones are
  capped at the bucket array, whatever their row count.
* Result quantiles: Greenwald-Khanna summaries (`percentile_approx`) with accuracy 10000, a rank
  error of at most n/10000, far inside 0.01 n + 1. The values returned are values of the group.
* Most traded instruments: per-instrument counts with map-side partial aggregation; each task
  ships at most one row per instrument, so the counts are exact at the cost of one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.gold import month_of

DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_distinct_instruments(trades: DataFrame) -> DataFrame:
    t = trades.where(
        F.col("account").isNotNull() & F.col("transaction_date").isNotNull() & F.col("instrument_key").isNotNull()
    )
    return t.groupBy("account", month_of("transaction_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("instrument_key", DISTINCT_LG_K)).cast("double").alias("n_instruments_est")
    )


def approx_result_quantiles(trades: DataFrame) -> DataFrame:
    t = trades.where(F.col("account").isNotNull() & F.col("transaction_currency").isNotNull() & F.col("result").isNotNull())
    q = F.percentile_approx("result", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return t.groupBy("account", "transaction_currency").agg(F.count(F.lit(1)).alias("n_closed"), q.alias("q")).select(
        "account", "transaction_currency", "n_closed",
        *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p10", "p50", "p90"))],
    )


def approx_top_instruments(trades: DataFrame, share: float = 0.01) -> DataFrame:
    counts = trades.where(F.col("instrument_key").isNotNull()).groupBy("instrument_key").agg(
        F.count(F.lit(1)).alias("est_trades")
    )
    total = counts.agg((F.sum("est_trades") * share).alias("_least"))  # one row, joined back to all
    return counts.join(F.broadcast(total), F.col("est_trades") >= F.col("_least")).select("instrument_key", "est_trades")
