"""Average-cost results and closed purchases against plain loops over the same trades, and month-end values against SQL."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from brokerlake.functions.numbers import rounded
from brokerlake.functions.text import trade_side
from brokerlake.operators.holdings import holding_periods
from brokerlake.operators.model import fact_trades
from brokerlake.operators.silver_sql import MONTH_END_PORTFOLIO_VALUE_SQL
from brokerlake.operators.staging import stage_transactions
from brokerlake.plans import table_queries as q
from brokerlake.plans.silver_views import SilverViews
from helpers import duck
from pyspark.sql import functions as F


def by_hand(trades):
    """Results per account, instrument and currency, one trade after the other within a day."""
    groups = defaultdict(lambda: defaultdict(list))
    for t in trades:
        if None not in (t.account, t.instrument_key, t.transaction_currency, t.transaction_date, t.amount, t.units) and t.units:
            groups[t.account, t.instrument_key, t.transaction_currency][t.transaction_date].append(t)
    for key, days in groups.items():
        held = matched = unmatched = Decimal(0)
        cost = proceeds = of_sold = 0.0
        for day in sorted(days):
            for t in days[day]:
                if t.side == "buy":
                    held, cost = held + t.units, cost - float(t.amount)
            sells = [t for t in days[day] if t.side == "sell"]
            sold, received = sum(t.units for t in sells), sum(t.amount for t in sells)
            if sells:
                m = min(sold, held)
                taken = cost * float(m / held) if held else 0.0
                proceeds += float(received) * float(m / sold)
                held, cost, of_sold = held - m, cost - taken, of_sold + taken
                matched, unmatched = matched + m, unmatched + sold - m
        exported = sum((t.result for d in days.values() for t in d if t.result is not None), Decimal(0))
        yield (*key, held, cost, matched, unmatched, proceeds, of_sold, proceeds - of_sold, exported)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_average_cost_matches_a_loop(spark, data_dir, folder):
    path = str(data_dir / folder)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in q.average_cost_results(spark, path).collect()}
    v = SilverViews.from_tables(spark, path)
    staged = stage_transactions(v.bronze, with_ids=False, more={"units": F.abs(rounded(F.col("antal"), 4))})
    trades = fact_trades(staged, v.dim_instrument, "units").withColumn("side", trade_side(F.col("transaction_type"))).collect()
    want = {r[:3]: r[3:] for r in by_hand(trades)}
    assert got.keys() == want.keys() and got
    for key, row in want.items():
        assert [float(x) for x in got[key]] == pytest.approx([float(x) for x in row], abs=0.01)


def lots_by_hand(trades):
    """Purchases and sales matched with a queue, day by day."""
    days = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for t in trades:
        if None not in (t.account, t.instrument_key, t.transaction_currency, t.transaction_date, t.amount, t.units) and t.units:
            day, at = days[t.account, t.instrument_key, t.transaction_currency, t.transaction_date], 0 if t.side == "buy" else 2
            day[at] += t.units
            day[at + 1] += float(t.amount)
    queues = defaultdict(list)
    for (*key, date), (bought, paid, sold, received) in sorted(days.items()):
        queue, left = queues[tuple(key)], sold
        if bought:
            queue.append([date, bought, bought, -paid])
        while left and queue:
            lot = queue[0]
            taken = min(left, lot[1])
            yield (*key, lot[0], date), (taken, lot[3] * float(taken / lot[2]), received * float(taken / sold), (date - lot[0]).days)
            left, lot[1] = left - taken, lot[1] - taken
            if not lot[1]:
                queue.pop(0)


def same_lots(found, trades) -> int:
    rows = [tuple(r) for r in found]
    got, want = {r[:5]: r[5:] for r in rows}, dict(lots_by_hand(trades))
    assert len(got) == len(rows) and got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][0] == row[0] and got[key][3] == row[3]
        assert got[key][1:3] == pytest.approx(row[1:3], abs=0.01)
    return len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_close_the_oldest_purchases(spark, data_dir, folder):
    path = str(data_dir / folder)
    v = SilverViews.from_tables(spark, path)
    staged = stage_transactions(v.bronze, with_ids=False, more={"units": F.abs(rounded(F.col("antal"), 4))})
    trades = fact_trades(staged, v.dim_instrument, "units").withColumn("side", trade_side(F.col("transaction_type")))
    found = q.holding_periods(spark, path)
    assert same_lots(found.collect(), trades.collect())
    keys = ["account", "instrument_key", "transaction_currency"]
    sums = {tuple(r)[:3]: (r.u, r.p) for r in found.groupBy(*keys).agg(F.sum("units").alias("u"), F.sum("proceeds").alias("p")).collect()}
    for r in q.average_cost_results(spark, path).collect():
        units, proceeds = sums.get(tuple(r)[:3], (0, 0.0))
        assert units == r.matched_units and proceeds == pytest.approx(r.proceeds, abs=0.01)


def test_sales_of_units_never_held(spark):
    """Random small trades: sales before any purchase, over the stock, and on the day of a purchase."""
    rng = random.Random(3)
    rows = []
    for _ in range(900):
        side, units = rng.choice(["Köp", "Sälj"]), Decimal(rng.choice(["0", "1", "2.5", "3", "0.0001", "7"]))
        amount = units * rng.randint(1, 9) * (-1 if side == "Köp" else 1)
        rows.append((f"a{rng.randint(1, 25)}", rng.choice([1, 2, None]), "SEK", dt.date(2024, 1, rng.randint(1, 20)), side, amount, units, None))
    schema = "account string, instrument_key bigint, transaction_currency string, transaction_date date, transaction_type string, amount decimal(20,4), units decimal(20,4), result decimal(20,2)"
    trades = spark.createDataFrame(rows, schema)
    assert same_lots(holding_periods(trades).collect(), trades.withColumn("side", trade_side(F.col("transaction_type"))).collect()) > 100
    assert holding_periods(trades.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_month_end_values_match_sql(spark, data_dir, folder):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in q.month_end_portfolio_value(spark, str(data_dir / folder)).collect()}
    want = {r[:3]: r[3:] for r in duck(MONTH_END_PORTFOLIO_VALUE_SQL, data_dir / folder)}
    assert got.keys() == want.keys() and got
    for key, row in want.items():
        assert got[key] == pytest.approx(row, rel=1e-9, abs=1e-6)  # sums of doubles, added in any order
