"""A cleaned panel that is kept by month and follows every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivergrid.operators.combine import normalise
from rivergrid.operators.keys import exclude_segments, split_quarantine
from rivergrid.operators.monthly import MonthlyRules
from rivergrid.spec import DATE, PanelSpec
from rivergrid.streaming.upsert import MONTH, MonthStore, by_day, month_of


class MonthlyPanel:
    """The panel stored below ``root``, cleaned by the rules of ``spec``.

    A key lies in one month, so each month has its own quarantine. Fills and means over all months
    come from sums that are stored per month and segment: a delivery reads and writes only the months
    it brings, and still changes what other months are filled with.
    """

    def __init__(self, root: str, spec: PanelSpec):
        self.spec, self.store = spec, MonthStore(root, DATE)

    def deliver(self, rows: DataFrame) -> None:
        """Replace each calendar month of which ``rows`` has a row, as a whole.

        The same rows may be delivered again, as they must be if an earlier attempt broke off.
        """
        try:
            staged = self.store.stage(normalise(rows, self.spec.drop).withColumn(MONTH, month_of(DATE)))
            self.replace(staged, [r[0] for r in staged.select(MONTH).distinct().collect()])
        finally:
            self.store.clear(rows.sparkSession)

    def replace(self, rows: DataFrame, months: list[str]) -> None:
        """Put ``rows``, all there are of ``months``, in place of these months."""
        bare = rows.drop(MONTH)
        rules = MonthlyRules.of(self.spec, bare.columns)
        # Stored once in the order of their dates, so that neither rules nor writing count keys or shuffle rows again.
        clean, quarantine = split_quarantine(by_day(exclude_segments(bare, self.spec.exclude)), self.spec.keys, store=self.store.stage)
        settled = rules.settle(clean)
        self.store.publish("checked", settled.unionByName(quarantine, allowMissingColumns=True), months, ordered=True)
        self.store.publish("sums", rules.sums(settled), months)

    def panel(self, spark: SparkSession) -> DataFrame | None:
        """The cleaned panel of all months, None before the first delivery."""
        checked = self.store.table(spark, "checked")
        if checked is None:
            return None
        settled = checked.where("reason IS NULL").drop("reason", "n_key_rows")
        return MonthlyRules.of(self.spec, settled.columns).finish(settled, self.store.table(spark, "sums"))

    def quarantine(self, spark: SparkSession) -> DataFrame | None:
        """The rows of all months whose key is repeated or incomplete."""
        checked = self.store.table(spark, "checked")
        return None if checked is None else checked.where("reason IS NOT NULL")
