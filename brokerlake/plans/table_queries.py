"""Named queries over a folder holding `bronze_transactions` and `instrument_rules` tables.

Each function takes (spark, folder) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.numbers import rounded
from brokerlake.operators import approx, gold, holdings, model, quality, reports, timeseries
from brokerlake.operators import staging as stg
from brokerlake.plans.silver_views import SilverViews
from brokerlake.sources.tables import read_table


def _views(spark: SparkSession, folder: str, with_rules: bool = True) -> SilverViews:
    return SilverViews.from_tables(spark, folder, with_rules)


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_transactions")


def _by_instrument(views: SilverViews, report) -> DataFrame:
    """A report over trades grouped by instrument, which joins the dimension after grouping.

    Trades go by the instruments' natural keys; only the report's rows look up their stored keys.
    """
    trades = views.trades_unlinked
    found = report(trades.withColumn("instrument_key", model.natural_key(trades)))
    keys = model.dim_natural_keys(views.dim_instrument)
    named = found.withColumnRenamed("instrument_key", "natural_key").join(keys, "natural_key", "left")
    return named.select(*found.columns)


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _views(spark, folder, False).staged


def staging_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    return stg.staging_constraint_report(read_table(spark, folder, "bronze_transactions"))


def parse_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return stg.parse_failure_report(_bronze(spark, folder))


def classify_instruments(spark: SparkSession, folder: str) -> DataFrame:
    v = _views(spark, folder)
    return model.classify_instruments(v.staged_plain, v.rules)


def rule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return model.rule_conflicts(read_table(spark, folder, "instrument_rules"))


def dim_instrument(spark: SparkSession, folder: str) -> DataFrame:
    return _views(spark, folder).dim_instrument


def fact_trades(spark: SparkSession, folder: str) -> DataFrame:
    return _views(spark, folder).fact_trades


def fact_cash_movements(spark: SparkSession, folder: str) -> DataFrame:
    return _views(spark, folder, False).fact_cash_movements


def gold_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_monthly_performance(_views(spark, folder).trades_unlinked)


def gold_instrument_performance(spark: SparkSession, folder: str) -> DataFrame:
    v = _views(spark, folder)
    return gold.gold_instrument_performance(v.report_trades, v.dim_instrument)


def gold_weekly_performance(spark: SparkSession, folder: str) -> DataFrame:
    v = _views(spark, folder)
    return gold.gold_weekly_performance(v.trades_unlinked, v.calendar())


def weekday_activity(spark: SparkSession, folder: str) -> DataFrame:
    v = _views(spark, folder)
    return gold.weekday_activity(v.trades_unlinked, v.calendar())


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    return gold.restated_months(_views(spark, folder, False).trades_unlinked)


def monthly_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_turnover(_views(spark, folder).trades_unlinked)


def cash_flow_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cash_flow_monthly(_views(spark, folder, False).cash_plain)


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_summary(_views(spark, folder, False).staged_plain)


def top_instruments_by_result(spark: SparkSession, folder: str) -> DataFrame:
    v = _views(spark, folder)
    return reports.top_instruments_by_result(v.report_trades, v.dim_instrument)


def unclassified_instruments(spark: SparkSession, folder: str) -> DataFrame:
    v = _views(spark, folder)
    return reports.unclassified_instruments(v.dim_instrument, v.report_trades)


def isin_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.isin_name_conflicts(_views(spark, folder, False).trades_unlinked)


def daily_trade_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _by_instrument(_views(spark, folder), reports.daily_trade_prices)


def account_instrument_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _by_instrument(_views(spark, folder), reports.account_instrument_performance)


def ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ledger_files(read_table(spark, folder, "bronze_transactions"))


def account_cash_balance(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.account_cash_balance(_views(spark, folder, False).staged_plain)


def open_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _by_instrument(_views(spark, folder), timeseries.open_positions)


def position_history(spark: SparkSession, folder: str) -> DataFrame:
    return _by_instrument(_views(spark, folder), timeseries.position_history)


def realized_result_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.realized_result_drawdown(_views(spark, folder, False).trades_unlinked)


def rolling_30d_result(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.rolling_30d_result(_views(spark, folder, False).trades_unlinked)


def fx_converted_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly performance per account in Swedish kronor."""
    staged = stg.stage_transactions(_bronze(spark, folder), with_ids=False, more={"fx_rate": rounded(F.col("valutakurs"), 4)})
    return gold.converted_performance(model.trade_rows(staged))


def month_end_portfolio_value(spark: SparkSession, folder: str) -> DataFrame:
    v = _views(spark, folder)
    return holdings.month_end_portfolio_value(v.report_trades, v.dim_instrument)


def _trades_with_units(spark: SparkSession, folder: str) -> DataFrame:
    v = _views(spark, folder)
    staged = stg.stage_transactions(v.bronze, with_ids=False, more={"units": F.abs(rounded(F.col("antal"), 4))})
    return model.fact_trades(staged, v.dim_instrument, "units")


def average_cost_results(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.average_cost_results(_trades_with_units(spark, folder))


def holding_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the purchases it closes, oldest first."""
    return holdings.holding_periods(_trades_with_units(spark, folder))


def merge_split_instruments(spark: SparkSession, folder: str) -> DataFrame:
    v = _views(spark, folder)
    return holdings.merge_split_instruments(v.trades_unlinked, v.dim_instrument)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report(_bronze(spark, folder))


def consolidate_exports(spark: SparkSession, folder: str) -> DataFrame:
    return quality.consolidate_exports(_bronze(spark, folder))


def overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    return quality.overlapping_exports(_bronze(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_rows_report(_bronze(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_reconciliation(_bronze(spark, folder), _views(spark, folder, False).staged_plain)


def approx_distinct_instruments(spark: SparkSession, folder: str) -> DataFrame:
    trades = _views(spark, folder, False).trades_unlinked  # natural keys are as distinct as stored ones
    return approx.approx_distinct_instruments(trades.withColumn("instrument_key", model.natural_key(trades)))


def approx_result_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_result_quantiles(_views(spark, folder, False).trades_unlinked)


def approx_top_instruments(spark: SparkSession, folder: str) -> DataFrame:
    return _by_instrument(_views(spark, folder), approx.approx_top_instruments)


def median_load_time(bronze: DataFrame):
    """A load time near the middle of a bronze table's distinct load times, found by Spark."""
    loads = bronze.select(F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("t")).distinct()
    middle = loads.agg(F.percentile_approx("t", 0.5, 10000)).first()[0]
    return bronze.sparkSession.range(1).select(
        F.timestamp_micros(F.lit(middle)).cast("timestamp_ntz").alias("w")
    ).first().w


def dim_instrument_upsert(spark: SparkSession, folder: str, split_at=None) -> DataFrame:
    """Rows that merging the loads after `split_at` adds to the dimension of the loads up to it."""
    v = _views(spark, folder)
    w = split_at if split_at is not None else median_load_time(v.bronze)
    old = v.staged_plain.where(F.col("loaded_at") <= F.lit(w))
    new = v.staged_plain.where(F.col("loaded_at") > F.lit(w))
    existing = model.dim_instrument(old, v.rules)
    return model.dim_instrument_upsert(existing, new, v.rules, existing.count())


def instrument_asset_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from brokerlake.operators.classifier import instrument_asset_classifier as classify

    return classify(_views(spark, folder).dim_instrument)


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension over the range of valid transaction dates in the bronze table."""
    bounds = _views(spark, folder, False).staged_plain.agg(
        F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")
    ).first()
    if bounds.lo is None:
        return model.dim_date(spark, *model.DEFAULT_CALENDAR).limit(0)
    return model.dim_date(spark, bounds.lo, bounds.hi)
