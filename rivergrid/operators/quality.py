"""Range checks, gap fills and attached aggregates.

Rules run in order. A range check blanks values outside its bounds (a value equal to a bound
is valid). A fill replaces NULLs (masked or originally missing) with an aggregate of the
present values, over the whole table or per group; a group with no present value stays NULL.
Statistics of independent rules are computed from one masked base, one aggregate per
distinct grouping; a new stage starts only where a rule reads a column an earlier fill
changed, so later rules still see earlier results. Statistics are stored when a rule is laid over a
table, one row per group, so that reading the result again doesn't compute them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.functions.aggregates import agg_expr, agg_name
from rivergrid.functions.columns import mask_range
from rivergrid.operators.quantiles import exact_quantiles
from rivergrid.session import cut_lineage
from rivergrid.spec import DATE, QaRule


def _tmp(rule: QaRule) -> str:
    return f"__fill_{rule.variable}"


def _order_col(df: DataFrame):
    return F.col(DATE) if DATE in df.columns else None


def _is_median(fn) -> bool:
    # Medians are ranked across range partitions instead of one buffer per group.
    return isinstance(fn, str) and fn == "median"


def global_stat(df: DataFrame, variable: str, fn) -> F.Column:
    """A whole-table aggregate of the present values, as a scalar subquery column."""
    src = df.where(F.col(variable).isNotNull())
    if _is_median(fn):
        found = exact_quantiles(src, [], variable, [0.5], ["__m"]).select("__m")
    else:
        found = src.select(agg_expr(fn, F.col(variable), _order_col(src)).cast("double").alias("__m"))
    return cut_lineage(found).scalar()


def impute_global(df: DataFrame, variable: str, fn="mean") -> DataFrame:
    """Fill NULLs of ``variable`` with ``fn`` over all present values of the table."""
    return df.withColumn(variable, F.coalesce(F.col(variable), global_stat(df, variable, fn)))


def group_stats(df: DataFrame, rules: list[QaRule]) -> DataFrame:
    """One row per group of ``rules[0].fill_by``: the fill value of each rule."""
    by = list(rules[0].fill_by)
    aggs = [
        agg_expr(r.fill, F.when(F.col(r.variable).isNotNull(), F.col(r.variable)), _order_col(df))
        .cast("double").alias(_tmp(r))
        for r in rules if not _is_median(r.fill)
    ]
    # A group without any present value of a variable gets NULL for it.
    present = [F.count(F.col(r.variable)).alias(f"__n_{r.variable}") for r in rules]
    stats = df.groupBy(*by).agg(*aggs, *present)
    for r in rules:
        if _is_median(r.fill):
            med = exact_quantiles(df.where(F.col(r.variable).isNotNull()), by, r.variable, [0.5], [_tmp(r)])
            stats = stats.join(med, on=by, how="left")
    return stats.select(*by, *[
        F.when(F.col(f"__n_{r.variable}") > 0, F.col(_tmp(r))).alias(_tmp(r)) for r in rules
    ])


def impute_grouped(df: DataFrame, variable: str, fn="mean", by=(DATE,)) -> DataFrame:
    """Fill NULLs of ``variable`` with ``fn`` of the present values of the same group."""
    return _apply_fills(df, [QaRule(variable, fill=fn, fill_by=tuple(by))])


def _apply_fills(df: DataFrame, pending: list[QaRule]) -> DataFrame:
    if not pending:
        return df
    cols = df.columns
    out = df
    scalars = {}
    groups: dict[tuple, list[QaRule]] = {}
    for r in pending:
        if r.fill_by:
            groups.setdefault(tuple(r.fill_by), []).append(r)
        else:
            scalars[r.variable] = global_stat(df, r.variable, r.fill)
    for by, rules in groups.items():
        # Join on the group columns with plain equality: a NULL group key gets no fill.
        out = out.join(cut_lineage(group_stats(df, rules)), on=list(by), how="left")
    fills = {}
    for r in pending:
        src = scalars[r.variable] if not r.fill_by else F.col(_tmp(r))
        fills[r.variable] = F.coalesce(F.col(r.variable), src)
    out = out.withColumns(fills)
    return out.select(*cols)


def apply_qa(df: DataFrame, rules) -> DataFrame:
    """Apply ``rules`` in order, skipping rules whose variable is absent."""
    pending: list[QaRule] = []
    for r in rules:
        if r.variable not in df.columns:
            continue
        # Pending fills must see their grouping columns as they are, and this rule what they filled.
        filled, grouping = {p.variable for p in pending}, {c for p in pending for c in p.fill_by}
        if filled & {r.variable, *r.fill_by} or r.variable in grouping:
            df, pending = _apply_fills(df, pending), []
        if r.lo is not None or r.hi is not None:
            df = df.withColumn(r.variable, mask_range(r.variable, r.lo, r.hi))
        if r.fill is not None:
            missing = [c for c in r.fill_by if c not in df.columns]
            if missing:
                raise ValueError(f"fill rule for {r.variable}: grouping column(s) {missing} absent")
            pending.append(r)
    return _apply_fills(df, pending)


def attach_group_agg(df: DataFrame, variable: str, fn="mean", level: str = "seg_id_nat") -> DataFrame:
    """Add ``{variable}_{fn}``: ``fn`` over all rows sharing ``level`` (NULL level: no value)."""
    name = f"{variable}_{agg_name(fn)}"
    order = F.col(DATE) if DATE in df.columns and level != DATE else None
    if _is_median(fn):
        stats = exact_quantiles(df, [level], variable, [0.5], [name])
    else:
        stats = df.groupBy(level).agg(agg_expr(fn, F.col(variable), order).alias(name))
    return df.join(cut_lineage(stats), on=level, how="left").select(*df.columns, name)


def apply_aggs(df: DataFrame, rules) -> DataFrame:
    for r in rules:
        if r.variable in df.columns and r.level in df.columns:
            df = attach_group_agg(df, r.variable, r.fn, r.level)
    return df


def mask_counts(df: DataFrame, rules) -> DataFrame:
    """Per rule: values present before it, blanked below / above its bounds, filled, left NULL.

    ``df`` is the table before any rule. The original values ride along through the rules,
    so one aggregate pass over the result gives every count.
    """
    active = [r for r in rules if r.variable in df.columns]
    orig = {f"__orig_{r.variable}": F.col(r.variable) for r in active}
    after = apply_qa(df.withColumns(orig), active) if orig else df
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for r in active:
        o, v = F.col(f"__orig_{r.variable}"), F.col(r.variable)
        below = (o < F.lit(float(r.lo))) if r.lo is not None else F.lit(False)
        above = (o > F.lit(float(r.hi))) if r.hi is not None else F.lit(False)
        masked_null = o.isNull() | below | above
        aggs += [
            F.count(o).alias(f"{r.variable}__present"),
            F.count_if(below).alias(f"{r.variable}__below"),
            F.count_if(above).alias(f"{r.variable}__above"),
            F.count_if(masked_null & v.isNotNull()).alias(f"{r.variable}__filled"),
            F.count_if(v.isNull()).alias(f"{r.variable}__null_after"),
        ]
    stats = after.agg(*aggs)
    structs = [
        F.struct(
            F.lit(r.variable).alias("variable"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            *[F.col(f"{r.variable}__{k}").cast("bigint").alias(f"n_{k}")
              for k in ("present", "below", "above", "filled", "null_after")],
        )
        for r in active
    ]
    return stats.select(F.inline(F.array(*structs)))
