"""The silver model computed on the fly from a raw bronze table and the classification rules.

`SilverViews` is the read path used by reports when no stored lake is given: each layer is a lazy
DataFrame built from the one before, so Catalyst prunes the columns every report does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brokerlake.operators import model
from brokerlake.operators.staging import stage_transactions
from brokerlake.sources.tables import read_table


class SilverViews:
    """Staging, dimensions and facts over one bronze DataFrame."""

    def __init__(self, spark: SparkSession, bronze: DataFrame, rules: DataFrame | None = None):
        self.spark = spark
        self.bronze = bronze
        self._rules = rules

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, with_rules: bool = True) -> "SilverViews":
        bronze = read_table(spark, root, "bronze_transactions")
        rules = read_table(spark, root, "instrument_rules") if with_rules else None
        return cls(spark, bronze, rules)

    @property
    def rules(self) -> DataFrame:
        if self._rules is None:
            raise ValueError("classification rules are needed for this view")
        return self._rules

    @cached_property
    def staged(self) -> DataFrame:
        """Staging with row ids (numbered 1..N when the bronze table stores none)."""
        return stage_transactions(self.bronze)

    @cached_property
    def staged_plain(self) -> DataFrame:
        """Staging for reports, which never read row ids, so no numbering job runs."""
        return stage_transactions(self.bronze, with_ids=False)

    @cached_property
    def dim_instrument(self) -> DataFrame:
        return model.dim_instrument(self.staged_plain, self.rules)

    @cached_property
    def fact_trades(self) -> DataFrame:
        return model.fact_trades(self.staged, self.dim_instrument)

    @cached_property
    def report_trades(self) -> DataFrame:
        """Trade facts with instrument keys, for reports (row ids left out)."""
        return model.fact_trades(self.staged_plain, self.dim_instrument)

    @cached_property
    def fact_cash_movements(self) -> DataFrame:
        return model.fact_cash_movements(self.staged)

    @cached_property
    def cash_plain(self) -> DataFrame:
        return model.fact_cash_movements(self.staged_plain)

    @cached_property
    def trades_unlinked(self) -> DataFrame:
        """Trade rows without the dimension lookup, for reports that need no instrument key."""
        return model.trade_rows(self.staged_plain)

    def calendar(self) -> DataFrame:
        return model.dim_date(self.spark, *model.DEFAULT_CALENDAR)
