"""Activity reports over the facts: turnover, cash flow, account summaries, instrument drill-downs.

Every report is a single hash aggregation (partial aggregation on the map side) or an aggregation
followed by a window over the already-reduced rows, so no raw fact row is ever sorted per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.text import is_trade, trade_side, type_key
from brokerlake.operators.gold import money_sum, month_of, performance_measures


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fee_ratio() -> Column:
    """Fees as a share of what was bought and sold, NULL without volume."""
    volume = F.col("bought") + F.col("sold")
    return F.when(volume != 0, F.col("fees").cast("double") / volume.cast("double"))


def monthly_turnover(trades: DataFrame) -> DataFrame:
    t = _not_null(trades, "account", "transaction_currency", "transaction_date").withColumn(
        "side", trade_side(F.col("transaction_type"))
    )
    buy, sell = F.col("side") == "buy", F.col("side") == "sell"
    agg = t.groupBy("account", "transaction_currency", month_of("transaction_date").alias("month")).agg(
        F.count_if(buy).alias("n_buys"),
        F.count_if(sell).alias("n_sells"),
        money_sum(F.when(buy, -F.col("amount"))).alias("bought"),
        money_sum(F.when(sell, F.col("amount"))).alias("sold"),
        money_sum("fee").alias("fees"),
    )
    return agg.withColumn("fee_ratio", fee_ratio())


def cash_flow_monthly(cash: DataFrame) -> DataFrame:
    return cash.groupBy(
        "account", "transaction_currency", month_of("transaction_date").alias("month"),
        type_key(F.col("transaction_type")).alias("movement_type"),
    ).agg(F.count(F.lit(1)).alias("n"), money_sum("amount").alias("total"))


def account_summary(staged: DataFrame) -> DataFrame:
    s = _not_null(staged, "account", "transaction_currency").withColumn("_trade", is_trade(F.col("transaction_type")))
    trade, cash = F.col("_trade"), ~F.col("_trade")
    return s.groupBy("account", "transaction_currency").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count_if(trade).alias("n_trades"),
        F.count_if(cash).alias("n_cash"),
        money_sum(F.when(trade, F.col("result"))).alias("realized_result"),
        money_sum(F.when(trade, F.col("fee"))).alias("fees"),
        money_sum(F.when(cash, F.col("amount"))).alias("net_cash"),
    )


def account_instrument_performance(trades: DataFrame) -> DataFrame:
    t = _not_null(trades, "account", "instrument_key")
    return t.groupBy("account", "instrument_key", "transaction_currency").agg(
        *performance_measures(),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("net_quantity"),
    )


def top_instruments_by_result(trades: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    t = _not_null(trades, "account", "transaction_currency", "instrument_key")
    per = (
        t.groupBy("account", "transaction_currency", "instrument_key")
        .agg(F.sum("result").cast("decimal(20,2)").alias("realized_result"), F.count("result").alias("_n"))
        .where(F.col("_n") > 0)
    )
    w = Window.partitionBy("account", "transaction_currency").orderBy(F.desc("realized_result"), "instrument_key")
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = dim.select("instrument_key", "instrument_name")
    return top.join(names, "instrument_key", "left").select(
        "account", "transaction_currency", "rank", "instrument_key", "instrument_name", "realized_result"
    )


def unclassified_instruments(dim: DataFrame, trades: DataFrame) -> DataFrame:
    counts = trades.where(F.col("instrument_key").isNotNull()).groupBy("instrument_key").agg(
        F.count(F.lit(1)).alias("n_trades")
    )
    return (
        dim.where(F.col("asset").isNull())
        .join(counts, "instrument_key", "left")
        .select("instrument_key", "instrument_name", "isin", "direction", "issuer",
                F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"))
    )


def isin_name_conflicts(trade_rows: DataFrame) -> DataFrame:
    pairs = _not_null(trade_rows, "isin", "instrument_name").select("isin", "instrument_name").distinct()
    return (
        pairs.groupBy("isin")
        .agg(F.count(F.lit(1)).alias("n_names"), F.sort_array(F.collect_list("instrument_name")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def daily_trade_prices(trades: DataFrame) -> DataFrame:
    t = _not_null(trades, "instrument_key", "transaction_date", "price", "quantity").where(F.col("quantity") != 0)
    units = F.abs(F.col("quantity")).cast("bigint")
    return (
        t.groupBy("instrument_key", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.sum(units).alias("units"),
            F.sum(units * F.col("price")).alias("_value"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .select("instrument_key", "transaction_date", "n_trades", "units",
                (F.col("_value").cast("double") / F.col("units")).alias("vwap"), "low_price", "high_price")
    )


def ledger_files(bronze: DataFrame) -> DataFrame:
    return (
        bronze.where(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded_at"))
    )
