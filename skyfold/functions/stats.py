"""Aggregate expressions: conditional counts, exact and approximate percentiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfold.functions.casts import col_of

__all__ = ["count_if", "pctl", "approx_pctl", "mean",
           "percentiles"]


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def pctl(x: str, p: float) -> Column:
    """Exact discrete percentile: the smallest value with at least p of the values <= it."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{x}`)")


def approx_pctl(x, p, accuracy: int = 10000) -> Column:
    return F.percentile_approx(col_of(x), p, accuracy)


def mean(x) -> Column:
    return F.avg(col_of(x).cast("double"))


def percentiles(x, ps: list[float], approx: bool = False, accuracy: int = 10000) -> Column:
    """An array of percentiles: exact (smallest value with at least p of the values <= it) or sketched."""
    if approx:
        return F.percentile_approx(col_of(x), ps, accuracy)
    return F.array(*[pctl(x if isinstance(x, str) else str(x), p) for p in ps])
