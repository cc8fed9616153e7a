"""Casts from text where bad input gives null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "to_money", "whole_int", "finite_float", "strict_date",
    "band", "ratio",
]

STRICT_DATE = r"^\d{4}-\d{2}-\d{2}$"
WHOLE_DIGITS = r"^[0-9]+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed text to a decimal, rounded half up; bad text gives null."""
    return F.expr(f"try_cast(trim({_sql(c)}) as decimal({precision},{scale}))") if isinstance(c, str) \
        else F.trim(c).try_cast(f"decimal({precision},{scale})")


def _sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def whole_int(c) -> Column:
    """An integer only from whole-digit (trimmed) text, such as '2'; '2.0' or '-1' give null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(WHOLE_DIGITS), t.try_cast("int"))


def finite_float(c) -> Column:
    """Trimmed text as a double, null unless it is a finite number."""
    x = F.trim(col_of(c)).try_cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def strict_date(c) -> Column:
    """A date only from exact yyyy-MM-dd text naming a real calendar day."""
    t = col_of(c)
    return F.when(t.rlike(STRICT_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def band(c, cuts: list[tuple[float, str]], default: str) -> Column:
    """Threshold ladder: the label of the first cut the value is below."""
    x = col_of(c)
    out = None
    for bound, label in cuts:
        out = (F.when(x < bound, label) if out is None else out.when(x < bound, label))
    return out.otherwise(default) if out is not None else F.lit(default)


def ratio(a, b, scale: float = 1.0, digits: int | None = None) -> Column:
    """scale * a / b, 0 when the denominator is zero or null."""
    r = F.coalesce(F.try_divide(col_of(a).cast("double") * F.lit(scale), col_of(b).cast("double")), F.lit(0.0))
    return F.round(r, digits) if digits is not None else r
