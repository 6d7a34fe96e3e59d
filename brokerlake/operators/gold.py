"""Gold views: realized trading performance at several grains.

All views read `fact_trades` and share five measures. Money is summed per transaction currency
and never converted. Each view is one hash aggregation with map-side partial aggregation, so a hot
account or month only ever ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.schemas import MONEY


def money_sum(c: Column | str) -> Column:
    """Sum of money as decimal(20,2), 0 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def performance_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_trades"),
        F.count("result").alias("n_closed"),
        F.count_if(F.col("result") > 0).alias("n_wins"),
        money_sum("result").alias("realized_result"),
        money_sum("fee").alias("fees"),
    ]


def month_of(c: Column | str) -> Column:
    return F.date_format(c, "yyyy-MM")


def gold_monthly_performance(trades: DataFrame) -> DataFrame:
    return trades.groupBy("account", "transaction_currency", month_of("transaction_date").alias("month")).agg(
        *performance_measures()
    )


def restated_months(trades: DataFrame) -> DataFrame:
    """Months already reported that a later load changed, with their figures before and after it.

    Rows with the same load time are one load. The window runs over one row per group and load.
    """
    keys = ("account", "transaction_currency", "month")
    loads = trades.groupBy("loaded_at", *keys[:2], month_of("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("trades"), money_sum("result").alias("result"), money_sum("fee").alias("fees")
    )
    so_far = Window.partitionBy(*keys).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    figures = {name: F.sum(name).over(so_far) for name in ("trades", "result", "fees")}
    after = loads.withColumns({f"{name}_after": total.cast(loads.schema[name].dataType) for name, total in figures.items()})
    before = {name: (F.col(f"{name}_after") - F.col(name)).cast(loads.schema[name].dataType).alias(f"{name}_before") for name in figures}
    columns = [c for name in figures for c in (before[name], f"{name}_after")]
    return after.select("loaded_at", *keys, *columns).where("trades_before > 0")


def converted_performance(trades: DataFrame, currency: str = "SEK") -> DataFrame:
    """Monthly performance per account in one currency, each trade converted by its own exported rate.

    `trades` are trade rows with `fx_rate`, the value of one unit of instrument_currency. A trade in
    a third currency, or without a rate, is counted but adds no money.
    """
    own = F.upper("transaction_currency")
    same = own == currency.upper()
    by_rate = (own == F.upper("instrument_currency")) & (F.col("fx_rate") > 0)

    def converted(name: str) -> Column:
        return F.when(same, F.col(name)).when(by_rate, F.round(F.col(name) * F.col("fx_rate"), 2))

    return trades.groupBy("account", month_of("transaction_date").alias("month")).agg(
        *performance_measures()[:3],
        money_sum(converted("result")).alias(f"realized_result_{currency.lower()}"),
        money_sum(converted("fee")).alias(f"fees_{currency.lower()}"),
        F.count_if(~F.coalesce(same | by_rate, F.lit(False))).alias("n_unconverted"),
    )


def gold_instrument_performance(trades: DataFrame, dim: DataFrame) -> DataFrame:
    attrs = dim.select("instrument_key", "asset", "direction", "issuer")
    joined = trades.join(attrs, "instrument_key", "left")
    return joined.groupBy(
        *[F.coalesce(F.col(a), F.lit("Unknown")).alias(a) for a in ("asset", "direction", "issuer")],
        "transaction_currency",
    ).agg(*performance_measures())


def with_calendar(trades: DataFrame, calendar: DataFrame, *fields: str) -> DataFrame:
    """Look each trade date up in the calendar; its size is fixed by its date range, so broadcast."""
    cal = calendar.select(F.col("calendar_date").alias("transaction_date"), *fields)
    return trades.join(F.broadcast(cal), "transaction_date", "left")


def gold_weekly_performance(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    joined = with_calendar(trades, calendar, "iso_year", "iso_week")
    return joined.groupBy("iso_year", "iso_week", "transaction_currency").agg(*performance_measures())


def weekday_activity(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    joined = with_calendar(trades, calendar, "iso_weekday")
    return joined.groupBy("iso_weekday", "transaction_currency").agg(*performance_measures())


def _with_staging(select: str) -> str:
    from brokerlake.operators.staging import STAGED_ROWS_SQL

    return "WITH " + STAGED_ROWS_SQL + select


# DuckDB SQL for the monthly view, an independent statement of it used by tests.
GOLD_MONTHLY_PERFORMANCE_SQL = _with_staging(
    """
SELECT account, transaction_currency, strftime(transaction_date, '%Y-%m') AS month,
       count(*) AS n_trades, count(result) AS n_closed, count(*) FILTER (WHERE result > 0) AS n_wins,
       CAST(coalesce(sum(result), 0) AS DECIMAL(20,2)) AS realized_result,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(20,2)) AS fees
FROM staged_trades
GROUP BY ALL
"""
)

# The same for restated months: every load with trades of a group looks up the loads before it.
RESTATED_MONTHS_SQL = _with_staging(
    """,
loads AS (
  SELECT loaded_at, account, transaction_currency, strftime(transaction_date, '%Y-%m') AS month,
         count(*) AS n, coalesce(sum(result), 0) AS result, coalesce(sum(fee), 0) AS fee
  FROM staged_trades GROUP BY ALL
)
SELECT a.loaded_at, a.account, a.transaction_currency, a.month,
       CAST(sum(b.n) AS BIGINT), CAST(sum(b.n) + a.n AS BIGINT),
       sum(b.result), sum(b.result) + a.result, sum(b.fee), sum(b.fee) + a.fee
FROM loads a JOIN loads b
  ON b.loaded_at < a.loaded_at AND a.account IS NOT DISTINCT FROM b.account
 AND a.transaction_currency IS NOT DISTINCT FROM b.transaction_currency AND a.month IS NOT DISTINCT FROM b.month
GROUP BY a.loaded_at, a.account, a.transaction_currency, a.month, a.n, a.result, a.fee
"""
)
