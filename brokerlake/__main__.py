"""Command line: `python -m brokerlake <command> ...`.

    load        --landing DIR --lake DIR --rules PATH     bronze load, then silver when needed
    refresh     --landing DIR --lake DIR --rules PATH     load, then update gold and name all tables
    update      --lake DIR --rules PATH                   update silver and gold after loads and name all tables
    backfill    --landing DIR --lake DIR --batch-files N  bronze load in batches of N files
    silver      --lake DIR --rules PATH                   silver load of pending bronze batches
    reload      --landing DIR --lake DIR --rules PATH     replace rows of loaded files that were edited
    withdraw    --lake DIR --rules PATH --load N          take back bronze load N
    reclassify  --lake DIR --rules PATH                   apply changed rules to stored instruments
    compact     --lake DIR                                merge small data files
    history     --lake DIR                                all committed loads
    report      --lake DIR --name NAME [--out PATH]       a gold view or report over the published silver
"""

from __future__ import annotations

import argparse
import datetime as dt

from brokerlake.operators import approx, gold, holdings, model, quality, reports, timeseries
from brokerlake.session import get_session


def _calendar(views: dict):
    return model.dim_date(views["fact_trades"].sparkSession, *model.DEFAULT_CALENDAR)


# Reports over the published tables, by the tables they read.
BY_TRADES = [
    gold.gold_monthly_performance, reports.monthly_turnover, reports.account_instrument_performance, reports.daily_trade_prices,
    timeseries.open_positions, timeseries.position_history, timeseries.realized_result_drawdown, timeseries.rolling_30d_result,
    approx.approx_distinct_instruments, approx.approx_result_quantiles, approx.approx_top_instruments,
]
BY_TRADES_AND_INSTRUMENTS = [gold.gold_instrument_performance, reports.top_instruments_by_result, holdings.month_end_portfolio_value]
BY_TRADES_AND_CALENDAR = [gold.gold_weekly_performance, gold.weekday_activity]
BY_STAGING = [reports.account_summary, timeseries.account_cash_balance]
BY_BRONZE = [quality.duplicate_rows_report, quality.overlapping_exports, quality.late_rows_report, quality.consolidate_exports]

REPORTS = {
    **{f.__name__: lambda v, f=f: f(v["fact_trades"]) for f in BY_TRADES},
    **{f.__name__: lambda v, f=f: f(v["fact_trades"], v["dim_instrument"]) for f in BY_TRADES_AND_INSTRUMENTS},
    **{f.__name__: lambda v, f=f: f(v["fact_trades"], _calendar(v)) for f in BY_TRADES_AND_CALENDAR},
    **{f.__name__: lambda v, f=f: f(v["stg_transactions"]) for f in BY_STAGING},
    **{f.__name__: lambda v, f=f: f(v["transactions"]) for f in BY_BRONZE},
    "cash_flow_monthly": lambda v: reports.cash_flow_monthly(v["fact_cash_movements"]),
    "unclassified_instruments": lambda v: reports.unclassified_instruments(v["dim_instrument"], v["fact_trades"]),
    "load_reconciliation": lambda v: quality.load_reconciliation(v["transactions"], v["stg_transactions"]),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brokerlake")
    parser.add_argument("command", choices=["load", "refresh", "update", "backfill", "silver", "reload", "withdraw", "reclassify", "compact", "history", "report"])
    parser.add_argument("--landing")
    parser.add_argument("--lake", required=True)
    parser.add_argument("--rules")
    parser.add_argument("--batch-files", type=int, default=100)
    parser.add_argument("--load", type=int)
    parser.add_argument("--name", choices=sorted(REPORTS))
    parser.add_argument("--out")
    args = parser.parse_args(argv)

    from brokerlake.plans import catalog, maintain, revise
    from brokerlake.plans.bronze_load import read_bronze
    from brokerlake.plans.full_load import backfill_in_batches, run_full_load
    from brokerlake.plans.silver_load import published_views, silver_load
    from brokerlake.sources.lake import Lake

    spark = get_session()
    lake = Lake(spark, args.lake)
    now = dt.datetime.now().replace(microsecond=0)
    if args.command == "load":
        run_full_load(spark, args.landing, lake, spark.read.parquet(args.rules), now).show()
    elif args.command == "refresh":
        catalog.refresh_reports(spark, args.landing, lake, spark.read.parquet(args.rules), now).show()
    elif args.command == "update":
        catalog.update_changed_reports(spark, lake, spark.read.parquet(args.rules)).show(truncate=False)
    elif args.command == "reload":
        rows = revise.reload_edited_files(spark, args.landing, lake, spark.read.parquet(args.rules), now)
        rows.groupBy("source_file").count().show(truncate=False)
    elif args.command == "withdraw":
        revise.withdraw_load(spark, lake, spark.read.parquet(args.rules), args.load).show()
    elif args.command == "reclassify":
        revise.reclassify_dimension(lake, spark.read.parquet(args.rules)).show(truncate=False)
    elif args.command == "compact":
        maintain.compact_lake(spark, lake).show()
    elif args.command == "history":
        maintain.load_history(spark, lake).show(1000, truncate=False)
    elif args.command == "backfill":
        report = backfill_in_batches(spark, args.landing, lake, args.batch_files, now)
        print(f"batches {report.batches}, rows {report.rows_loaded}, failed {report.failed}")
    elif args.command == "silver":
        silver_load(spark, lake, spark.read.parquet(args.rules)).show()
    else:
        df = REPORTS[args.name]({**published_views(lake), "transactions": read_bronze(lake).drop("batch_id")})
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
