"""Model-ready daily feature tables from an anchor series and covariates.

Both forecasting projects build the same shape of table; they differ only in
the specification below (which column is the anchor, how gaps in it are
filled, which lags, frames and horizons). The build is one lazy plan:

  dense calendar per series -> left joins of covariates on (keys, date)
  -> fills (forward, leading backward, zero) -> calendar fields
  -> lags, trailing means and sums, leads for labels -> row filter

Every window uses ``partitionBy(*keys).orderBy(date)``, so the fills and the
derived columns share one exchange and one sort. Partitions are single
series' calendars (bounded by days of history), so the windows stay cheap as
the number of series grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayline.functions.calendar import calendar_columns
from dayline.operators.align import (assert_unique, backward_fill_leading, calendar_spine,
                                     forward_fill, series_window)

LABEL_PREFIX = "target_t"


@dataclass(frozen=True)
class Covariate:
    """A covariate table joined on ``(*join_keys, date)``.

    ``join_keys`` is empty for covariates shared by every series (joined on
    date alone). ``columns`` are the value columns taken from it, in order.
    ``fill`` is 'carry' (forward, then leading backward when the spec allows)
    or 'zero' (0 on days without a row, never carried).
    """
    name: str
    df: DataFrame
    columns: tuple[str, ...]
    join_keys: tuple[str, ...] = ()
    fill: str = "carry"


@dataclass(frozen=True)
class FeatureSpec:
    """What to derive from the aligned table.

    anchor_fill: 'ffill' carries the last anchor value forward over added
    days, 'zero' leaves them null until the zero fill (so they become 0),
    'none' leaves them null.
    """
    anchor: str
    anchor_fill: str
    lags: tuple[int, ...]
    means: tuple[int, ...]
    sums: tuple[tuple[str, int, str], ...] = ()  # (source column, window, output name)
    horizons: tuple[int, ...] = (7, 30)
    backward_fill: bool = True
    zero_fill: bool = True
    keep_unlabelled: bool = False


def label_columns(horizons: Sequence[int]) -> list[str]:
    return [f"{LABEL_PREFIX}{h}" for h in horizons]


def check_covariates(covariates: Sequence[Covariate], keys: Sequence[str]) -> None:
    """Fail when a covariate has a date twice for the same series keys."""
    for cov in covariates:
        assert_unique(cov.df, [*cov.join_keys, "date"], f"repeated {cov.name} date")


def build_features(anchor: DataFrame, keys: Sequence[str], spec: FeatureSpec,
                   covariates: Sequence[Covariate] = ()) -> DataFrame:
    """Aligned, filled and derived feature table, one row per series day.

    ``anchor`` is ``(*keys, date, <spec.anchor>)`` with one row per series day.
    Columns come out as: keys, date, anchor, covariate columns, dow, month,
    is_wknd, lags, means, sums, labels.
    """
    a = spec.anchor
    grid = calendar_spine(anchor, keys).join(anchor.select(*keys, "date", a), [*keys, "date"], "left")
    cov_cols: list[str] = []
    carry_cols: list[str] = []
    for cov in covariates:
        right = cov.df.select(*cov.join_keys, "date", *[F.col(c).cast("double").alias(c) for c in cov.columns])
        grid = grid.join(right, [*cov.join_keys, "date"], "left")
        cov_cols += list(cov.columns)
        if cov.fill == "carry":
            carry_cols += list(cov.columns)
        else:
            grid = grid.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cov.columns})

    grid = grid.withColumn(a, F.col(a).cast("double"))
    filled = dict(forward_fill(carry_cols, keys))
    if spec.anchor_fill == "ffill":
        filled.update(forward_fill([a], keys))
    grid = grid.withColumns(filled) if filled else grid
    if spec.backward_fill and carry_cols:
        grid = grid.withColumns(backward_fill_leading(carry_cols, keys))
    if spec.zero_fill:
        zero_targets = [*cov_cols] + ([a] if spec.anchor_fill == "zero" else [])
        grid = grid.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero_targets})

    w = series_window(keys)
    derived = dict(calendar_columns())
    for k in spec.lags:
        derived[f"{a}_lag{k}"] = F.lag(a, k).over(w)
    for n in spec.means:
        derived[f"{a}_ma{n}"] = F.avg(a).over(w.rowsBetween(-(n - 1), Window.currentRow))
    for src, n, name in spec.sums:
        derived[name] = F.sum(src).over(w.rowsBetween(-(n - 1), Window.currentRow))
    for h, name in zip(spec.horizons, label_columns(spec.horizons)):
        derived[name] = F.lead(a, h).over(w)
    out = grid.withColumns(derived)

    keep = F.col(a).isNotNull()
    if not spec.keep_unlabelled:
        for name in label_columns(spec.horizons):
            keep = keep & F.col(name).isNotNull()
    ordered = [*keys, "date", a, *cov_cols, *derived.keys()]
    return out.where(keep).select(*ordered)


def feature_columns(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> list[str]:
    """Design-matrix columns: everything except keys, date and every label."""
    return [c for c in df.columns
            if c not in keys and c != date_col and not c.startswith(LABEL_PREFIX)]


class TargetColumnError(ValueError):
    """The target column cannot be resolved from the anchor table."""


def resolve_target(table: DataFrame, target_col: str, keys: Sequence[str] = (), date_col: str = "date",
                   out: str = "y") -> DataFrame:
    """``(*keys, date, y)`` from an anchor table.

    Uses ``target_col`` when present; otherwise the table's only column besides
    the keys and the date; anything else is an error. Other columns are dropped.
    """
    if target_col in table.columns:
        col = target_col
    else:
        others = [c for c in table.columns if c not in keys and c != date_col]
        if len(others) != 1:
            raise TargetColumnError(f"no {target_col!r} column and {len(others)} candidate columns: {others}")
        col = others[0]
    return table.select(*keys, date_col, F.col(col).cast("double").alias(out))
