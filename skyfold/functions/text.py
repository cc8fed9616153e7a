"""Text tests and transforms; substring tests ignore case, equality does not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfold.functions.casts import col_of

__all__ = [
    "clip",
    "resource_group", "fingerprint", "url_path",
]


def clip(c, n: int = 100, marker: str = "...") -> Column:
    """The first n characters, followed by a marker when the text is longer."""
    x = col_of(c)
    return F.when(F.length(x) > n, F.concat(F.substring(x, 1, n), F.lit(marker))).otherwise(x)


def resource_group(c) -> Column:
    """Segment 4 of a resource path such as /subscriptions/s/resourceGroups/rg/..."""
    return F.get(F.split(col_of(c), "/"), 4)


def fingerprint(*cols) -> Column:
    """MD5 key over the text of several columns (null-safe, separator-delimited)."""
    return F.md5(F.concat_ws("\u0001", *[F.coalesce(col_of(c).cast("string"), F.lit("\u0000")) for c in cols]))


def url_path(c) -> Column:
    """URL path: the text from the first '/' after the host up to '?'."""
    no_scheme = F.regexp_replace(col_of(c), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    return F.regexp_extract(no_scheme, r"^[^/?]*(/[^?]*)", 1)
