"""Panel rules split into a part that each month settles for itself and sums that months add up to.

Range checks and fills per date need no row of another month. Means over the whole table or over a
segment do, but they follow from one sum and one count per month and segment. A month can so be
added or replaced, and every mean brought up to date, without reading the rows of other months.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.operators.quality import apply_qa
from rivergrid.spec import DATE, SEG, PanelSpec, QaRule


@dataclass(frozen=True)
class MonthlyRules:
    """``own`` rules work on one month alone. The gaps of ``filled`` get the variable's mean over all
    months, and ``means`` are attached as the mean of their segment over all months."""

    own: tuple[QaRule, ...]
    filled: tuple[str, ...]
    means: tuple[str, ...]

    @staticmethod
    def of(spec: PanelSpec, columns: list[str]) -> MonthlyRules:
        """The rules of ``spec`` for a panel with these columns.

        Raises ValueError for rules whose result doesn't follow from sums and counts per month.
        """
        own, filled = [], []
        for r in spec.qa:
            if r.variable not in columns:
                continue
            if r.variable in filled:
                raise ValueError(f"{r.variable}: no rule may follow a fill over all months")
            if r.fill is None or DATE in r.fill_by:
                if set(r.fill_by) & set(filled):
                    raise ValueError(f"{r.variable}: can't be grouped by a column that is filled over all months")
                own.append(r)
            elif r.fill == "mean" and not r.fill_by:
                own.append(replace(r, fill=None))
                filled.append(r.variable)
            else:
                raise ValueError(f"{r.variable}: a fill over all months must be the mean of the whole table")
        means = [a for a in spec.aggs if a.variable in columns]
        for a in means:
            if a.fn != "mean" or a.level != SEG or a.variable in filled:
                raise ValueError(f"{a.variable}: an aggregate over all months must be a segment's mean of unfilled values")
        return MonthlyRules(tuple(own), tuple(filled), tuple(a.variable for a in means))

    def settle(self, rows: DataFrame) -> DataFrame:
        """``rows`` of whole months after the rules that need no other month."""
        return apply_qa(rows, self.own)

    def sums(self, settled: DataFrame) -> DataFrame:
        """One row per month (column ``date``: its first day) and segment: ``n_rows``, and ``{v}_n`` and
        ``{v}_sum`` of each variable whose mean is needed."""
        parts = [F.count(F.lit(1)).alias("n_rows")]
        for v in dict.fromkeys((*self.filled, *self.means)):
            parts += [F.count(v).alias(f"{v}_n"), F.sum(v).alias(f"{v}_sum")]
        return settled.groupBy(first_of_month(DATE).alias(DATE), SEG).agg(*parts)

    def finish(self, settled: DataFrame, sums: DataFrame) -> DataFrame:
        """The whole panel, from the settled rows and the sums of all its months."""
        mean = lambda v: F.try_divide(F.sum(f"{v}_sum"), F.sum(f"{v}_n"))
        out = settled.withColumns({v: F.coalesce(v, sums.agg(mean(v).alias("m")).scalar()) for v in self.filled}) if self.filled else settled
        if self.means:
            out = out.join(sums.groupBy(SEG).agg(*[mean(v).alias(f"{v}_mean") for v in self.means]), SEG, "left")
        return out.select(*settled.columns, *[f"{v}_mean" for v in self.means])


def first_of_month(date: str) -> Column:
    return F.date_trunc("month", date).cast("timestamp_ntz")
