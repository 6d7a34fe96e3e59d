"""What accounts hold: values at month ends, average cost, and instruments split in several.

Trades are reduced to one row per account, instrument and day first, so what a window or an array
gathers is bounded by the calendar and not by the number of trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.text import WHITE_SPACE, nfc, trade_side, trim_space
from brokerlake.operators.gold import money_sum, month_of
from brokerlake.operators.model import dim_natural_keys
from brokerlake.operators.reports import daily_trade_prices
from brokerlake.operators.timeseries import position_history
from brokerlake.sources.scratch import stored

UNITS = "decimal(20,4)"
LEDGER_KEYS = ("account", "instrument_key", "transaction_currency")
LOT = "struct<transaction_date: date, bought: bigint, paid: double>"
SALE = "struct<transaction_date: date, sold: bigint, received: double>"


def month_end_portfolio_value(trades: DataFrame, dim: DataFrame) -> DataFrame:
    """Holdings per account, instrument currency and month end, at the latest price known by then.

    Holdings last until the next trade. Only months in which any account traded are reported.
    The trades are read several times, so what is needed of them is stored once.
    """
    trades = stored(trades.select("account", "instrument_key", "transaction_date", "quantity", "price"))
    history = position_history(trades).withColumn("month", F.trunc("transaction_date", "month"))
    months = history.select("month").distinct().select(
        "month", F.row_number().over(Window.orderBy("month")).alias("n"), F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("last")
    )  # one row per calendar month
    following = F.lead("n").over(Window.partitionBy("account", "instrument_key").orderBy("transaction_date"))
    spans = history.join(F.broadcast(months), "month").withColumn("next", following)
    lasting = spans.where("position != 0 and (next is null or next > n)")
    held = lasting.select("account", "instrument_key", "position", F.explode(F.sequence("n", F.coalesce(F.col("next") - 1, F.col("last")))).alias("n"))
    held = held.join(F.broadcast(months.select("n", F.last_day("month").alias("day"))), "n").drop("n")

    prices = daily_trade_prices(trades).select("instrument_key", F.col("transaction_date").alias("day"), "vwap", F.lit(False).alias("asked"))
    asked = held.select("instrument_key", "day", F.lit(None).cast("double").alias("vwap"), F.lit(True).alias("asked")).distinct()
    latest = F.last("vwap", ignorenulls=True).over(Window.partitionBy("instrument_key").orderBy("day", "asked"))
    known = prices.unionByName(asked).withColumn("price", latest).where("asked").select("instrument_key", "day", "price")

    value = F.col("position") * F.col("price")
    valued = held.join(known, ["instrument_key", "day"]).join(dim.select("instrument_key", "instrument_currency"), "instrument_key")
    return valued.groupBy("account", "instrument_currency", month_of("day").alias("month")).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.coalesce(F.sum(F.when(F.col("position") > 0, value)), F.lit(0.0)).alias("long_value"),
        F.coalesce(F.sum(F.when(F.col("position") < 0, value)), F.lit(0.0)).alias("short_value"),
        F.count_if(F.col("price").isNull()).alias("n_unpriced"),
    )


def trading_days(trades: DataFrame) -> DataFrame:
    """What each account bought and sold of an instrument per currency and day.

    `trades` are trade facts with `units`, the unsigned quantity to four decimals. `bought` and `sold`
    count ten-thousandths of a unit, so that holdings end at exactly 0.
    """
    whole = trades.dropna(subset=[*LEDGER_KEYS, "transaction_date", "amount", "units"]).where("units != 0")
    buy = trade_side(F.col("transaction_type")) == "buy"
    count = (F.col("units") * 10_000).cast("bigint")

    def total(value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0))

    return whole.groupBy(*LEDGER_KEYS, "transaction_date").agg(
        total(count, buy).cast("bigint").alias("bought"),
        total(-F.col("amount"), buy).cast("double").alias("paid"),
        total(count, ~buy).cast("bigint").alias("sold"),
        total(F.col("amount"), ~buy).cast("double").alias("received"),
        F.sum("result").alias("result"),
    )


def as_units(count: Column) -> Column:
    return (count.cast(UNITS) / 10_000).cast(UNITS)


def holding_periods(trades: DataFrame) -> DataFrame:
    """Every sale with the purchases it closes, oldest first: how long units were kept, and what they earned.

    The n-th unit that a sale finds in stock is the n-th unit bought. So the purchases and the matched
    sales of an account both divide one line of units, and each stretch between two neighbouring ends
    belongs to one purchase and one sale. Units sold without being held give no row.

    `trades` as in `trading_days`; a day's purchases come before its sales.
    """
    by_day = Window.partitionBy(*LEDGER_KEYS).orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    days = trading_days(trades).withColumn("all_bought", F.sum("bought").over(by_day)).withColumn("net", F.col("all_bought") - F.sum("sold").over(by_day))
    # What sales asked for beyond the stock never left it: the lowest point of the net sum below 0.
    held = F.col("net") - F.least(F.lit(0), F.min("net").over(by_day))
    days = days.withColumn("all_matched", F.col("all_bought") - held)
    matched = F.col("all_matched") - F.lag("all_matched", 1, 0).over(Window.partitionBy(*LEDGER_KEYS).orderBy("transaction_date"))

    lot = F.when(F.col("bought") > 0, F.struct("transaction_date", "bought", "paid"))
    sale = F.when(F.col("matched") > 0, F.struct("transaction_date", "sold", "received"))
    ends = F.array(
        F.struct(F.col("all_bought").alias("end"), lot.alias("lot"), F.lit(None).cast(SALE).alias("sale")),
        F.struct(F.col("all_matched").alias("end"), F.lit(None).cast(LOT).alias("lot"), sale.alias("sale")),
    )
    line = days.withColumn("matched", matched).select(*LEDGER_KEYS, F.inline(ends)).where("lot is not null or sale is not null")
    line = line.groupBy(*LEDGER_KEYS, "end").agg(F.max("lot").alias("lot"), F.max("sale").alias("sale"))
    # From the last unit back to the first, the purchase or sale that a stretch lies in was met before it.
    back = Window.partitionBy(*LEDGER_KEYS).orderBy(F.desc("end"))
    met = back.rowsBetween(Window.unboundedPreceding, 0)
    stretches = line.select(
        *LEDGER_KEYS, (F.col("end") - F.lead("end", 1, 0).over(back)).alias("count"),
        F.last("lot", ignorenulls=True).over(met).alias("lot"), F.last("sale", ignorenulls=True).over(met).alias("sale"),
    )
    return stretches.where("sale is not null").select(
        *LEDGER_KEYS, F.col("lot.transaction_date").alias("buy_date"), F.col("sale.transaction_date").alias("sell_date"),
        as_units(F.col("count")).alias("units"),
        (F.col("lot.paid") * (F.col("count") / F.col("lot.bought"))).alias("cost"),
        (F.col("sale.received") * (F.col("count") / F.col("sale.sold"))).alias("proceeds"),
        F.datediff("sale.transaction_date", "lot.transaction_date").alias("days_held"),
    )


def average_cost_results(trades: DataFrame) -> DataFrame:
    """Realized results by average cost, and what the current holdings cost.

    `trades` as in `trading_days`. A day's buys come before its sells; sold units that no earlier buy
    explains are counted as unmatched.
    """
    days = trading_days(trades)

    def next_day(now: Column, day: Column) -> Column:
        holding, cost = now["held"] + day["bought"], now["cost"] + day["paid"]
        matched = F.least(day["sold"], holding)
        taken = F.when(holding > 0, cost * (matched / holding)).otherwise(0.0)
        proceeds = F.when(day["sold"] > 0, day["received"] * (matched / day["sold"])).otherwise(0.0)
        return F.struct(
            (holding - matched).alias("held"), (cost - taken).alias("cost"), (now["matched"] + matched).alias("matched"),
            (now["unmatched"] + day["sold"] - matched).alias("unmatched"), (now["proceeds"] + proceeds).alias("proceeds"), (now["of_sold"] + taken).alias("of_sold"),
        )

    none, zero = F.lit(0).cast("bigint"), F.lit(0.0)
    start = F.struct(none.alias("held"), zero.alias("cost"), none.alias("matched"), none.alias("unmatched"), zero.alias("proceeds"), zero.alias("of_sold"))
    in_order = F.array_sort(F.collect_list(F.struct("transaction_date", "bought", "paid", "sold", "received")))
    ended = days.groupBy(*LEDGER_KEYS).agg(in_order.alias("days"), money_sum("result").alias("exported_result")).withColumn("end", F.aggregate("days", start, next_day))

    def units(name: str) -> Column:
        return as_units(F.col(f"end.{name}"))

    return ended.select(
        *LEDGER_KEYS, units("held").alias("held_units"), F.col("end.cost").alias("held_cost"),
        units("matched").alias("matched_units"), units("unmatched").alias("unmatched_units"),
        F.col("end.proceeds").alias("proceeds"), F.col("end.of_sold").alias("cost_of_sold"),
        (F.col("end.proceeds") - F.col("end.of_sold")).alias("computed_result"), "exported_result",
    )


def name_form(name: Column) -> Column:
    """Comparable form of an instrument name: case, spacing and Unicode composition don't matter."""
    return F.regexp_replace(nfc(F.upper(trim_space(name))), f"[{WHITE_SPACE}]+", " ")


def merge_split_instruments(trades: DataFrame, dim: DataFrame) -> DataFrame:
    """For each dimension row without an ISIN, the row it belongs to.

    That is the row of the only ISIN traded under a matching name, or the first of the rows with
    matching names where none has an ISIN; with several ISINs a row stays on its own.
    """
    names = trades.where("isin is not null and instrument_name is not null").select("instrument_name", "isin").distinct()
    forms = names.select(name_form(F.col("instrument_name")).alias("form"), "isin")
    candidates = forms.groupBy("form").agg(F.count_distinct("isin").alias("n_candidates"), F.min("isin").alias("natural_key"))
    keyed = candidates.join(dim_natural_keys(dim).withColumnRenamed("instrument_key", "isin_key"), "natural_key")
    split = dim.where("isin is null").select("instrument_key", "instrument_name", name_form(F.col("instrument_name")).alias("form"))
    first = split.groupBy("form").agg(F.min("instrument_key").alias("first_key"))
    found = split.join(first, "form").join(keyed, "form", "left").withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)).cast("bigint"))
    merged = F.when(F.col("n_candidates") == 0, F.col("first_key")).when(F.col("n_candidates") == 1, F.col("isin_key")).otherwise(F.col("instrument_key"))
    return found.select("instrument_key", "instrument_name", "n_candidates", merged.alias("merged_key"))
