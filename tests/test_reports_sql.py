"""Each report over the bronze tables equals its DuckDB statement, on regular and on odd tables."""

import pytest

from brokerlake.operators import silver_sql as S
from brokerlake.operators.gold import GOLD_MONTHLY_PERFORMANCE_SQL, RESTATED_MONTHS_SQL
from brokerlake.plans import table_queries as q
from helpers import as_bag, duck, rows_of

CASES = {
    "gold_monthly_performance": GOLD_MONTHLY_PERFORMANCE_SQL,
    "restated_months": RESTATED_MONTHS_SQL,
    "classify_instruments": S.CLASSIFY_INSTRUMENTS_SQL,
    "dim_instrument": S.DIM_INSTRUMENT_SQL,
    "gold_instrument_performance": S.GOLD_INSTRUMENT_PERFORMANCE_SQL,
    "gold_weekly_performance": S.GOLD_WEEKLY_PERFORMANCE_SQL,
    "weekday_activity": S.WEEKDAY_ACTIVITY_SQL,
    "monthly_turnover": S.MONTHLY_TURNOVER_SQL,
    "cash_flow_monthly": S.CASH_FLOW_MONTHLY_SQL,
    "account_summary": S.ACCOUNT_SUMMARY_SQL,
    "account_instrument_performance": S.ACCOUNT_INSTRUMENT_PERFORMANCE_SQL,
    "top_instruments_by_result": S.TOP_INSTRUMENTS_BY_RESULT_SQL,
    "unclassified_instruments": S.UNCLASSIFIED_INSTRUMENTS_SQL,
    "isin_name_conflicts": S.ISIN_NAME_CONFLICTS_SQL,
    "daily_trade_prices": S.DAILY_TRADE_PRICES_SQL,
    "account_cash_balance": S.ACCOUNT_CASH_BALANCE_SQL,
    "open_positions": S.OPEN_POSITIONS_SQL,
    "position_history": S.POSITION_HISTORY_SQL,
    "rolling_30d_result": S.ROLLING_30D_RESULT_SQL,
    "realized_result_drawdown": S.REALIZED_RESULT_DRAWDOWN_SQL,
    "load_reconciliation": S.LOAD_RECONCILIATION_SQL,
    "ledger_files": S.LEDGER_FILES_SQL,
    "duplicate_rows_report": S.DUPLICATE_ROWS_REPORT_SQL,
    "rule_conflicts": S.RULE_CONFLICTS_SQL,
    "overlapping_exports": S.OVERLAPPING_EXPORTS_SQL,
    "late_rows_report": S.LATE_ROWS_REPORT_SQL,
    "fx_converted_performance": S.FX_CONVERTED_PERFORMANCE_SQL,
    "merge_split_instruments": S.MERGE_SPLIT_INSTRUMENTS_SQL,
    "staging_constraint_report": S.STAGING_CONSTRAINT_REPORT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name, folder):
    path = data_dir / folder
    got = rows_of(getattr(q, name)(spark, str(path)))
    want = duck(CASES[name], path)
    assert as_bag(got) == as_bag(want)


def test_overlaps_at_larger_scale(spark, data_dir):
    path = data_dir / "sf0.1"
    got = rows_of(q.overlapping_exports(spark, str(path)))
    assert as_bag(got) == as_bag(duck(S.OVERLAPPING_EXPORTS_SQL, path))
