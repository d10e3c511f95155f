"""Rule sets for panel preparation.

A :class:`PanelSpec` says how one panel is cleaned: which columns are dropped, which segments
are excluded, the ordered range/fill rules and the aggregate rules. ``PanelSpec.from_dict``
reads the same keys as a YAML rule file (``qaDict``-style ``min``/``max``/``na_action``/``na_by``
entries, where ``False`` disables a bound or action).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

SEG = "seg_id_nat"
DATE = "date"
KEYS = (SEG, DATE)

# Columns dropped from any delivered panel where present: site-level detail, holdout flags,
# daily extremes, and a blank-headed row index (pandas names it "Unnamed: 0", Spark "_c0").
DEFAULT_DROP = (
    "subseg_id", "site_id", "in_time_holdout", "in_space_holdout", "test",
    "min_temp_c", "max_temp_c", "Unnamed: 0", "_c0",
)

# The network outlet, left out of every checked panel and matrix.
OUTLET_SEGMENT = 1003

MODEL_VARIABLES = (
    "seg_tave_air", "seg_rain", "seg_outflow", "seg_tave_gw",
    "seg_tave_upstream", "seg_tave_water", "seg_width",
)


@dataclass(frozen=True)
class QaRule:
    """Blank values of ``variable`` outside ``[lo, hi]``, then optionally fill the gaps.

    ``fill`` is an aggregate name (see :mod:`rivergrid.functions.aggregates`) or callable;
    ``fill_by`` lists grouping columns, empty for one whole-table value.
    """

    variable: str
    lo: float | None = None
    hi: float | None = None
    fill: str | Callable | None = None
    fill_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class AggRule:
    """Attach ``{variable}_{fn}``, the aggregate over rows sharing ``level``, to every row."""

    variable: str
    fn: str | Callable
    level: str = SEG


@dataclass(frozen=True)
class PanelSpec:
    name: str
    drop: tuple[str, ...] = DEFAULT_DROP
    exclude: tuple[int, ...] = ()
    qa: tuple[QaRule, ...] = ()
    aggs: tuple[AggRule, ...] = ()
    suffix: str = ""
    keys: tuple[str, str] = KEYS

    @staticmethod
    def from_dict(name: str, conf: dict) -> "PanelSpec":
        def bound(v):
            return None if v is False or v is None else float(v)

        qa = []
        for var, r in (conf.get("qaDict") or {}).items():
            action = r.get("na_action", False)
            fill = None if action is False or action is None else action
            by = tuple(r.get("na_by") or ()) if fill is not None else ()
            qa.append(QaRule(var, bound(r.get("min", False)), bound(r.get("max", False)), fill, by))
        aggs = []
        for var, r in (conf.get("aggDict") or {}).items():
            fn = r.get("agg_function", False)
            if fn is False or fn is None:
                continue
            aggs.append(AggRule(var, fn, r.get("agg_level", SEG)))
        return PanelSpec(
            name=name,
            exclude=tuple(int(x) for x in conf.get("segsToExclude") or ()),
            qa=tuple(qa),
            aggs=tuple(aggs),
            suffix=conf.get("suffix") or "",
        )


# The standard range and fill rules, applied in this order.
STANDARD_QA = (
    QaRule("seg_tave_water", -50.0, 50.0),
    QaRule("discharge_cms", 0.0, None),
    QaRule("seg_tave_gw", 0.0, 50.0, fill="mean", fill_by=()),
    QaRule("seg_tave_upstream", -10.0, 50.0, fill="mean", fill_by=(DATE,)),
)
# The standard aggregate rule: mean modelled width per segment.
STANDARD_AGGS = (AggRule("seg_width", "mean", SEG),)


def standard_spec(name: str, exclude=(OUTLET_SEGMENT,), suffix: str = "") -> PanelSpec:
    return PanelSpec(name=name, exclude=tuple(exclude), qa=STANDARD_QA, aggs=STANDARD_AGGS, suffix=suffix)


# Lighter model grids: only water temperature within [-90, 50], nothing excluded or filled.
PLAIN_MODEL_SPEC = PanelSpec(
    name="model_plain", drop=(), exclude=(), qa=(QaRule("seg_tave_water", -90.0, 50.0),), aggs=()
)
