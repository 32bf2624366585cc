"""Value standardisation expressions for the report table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_aliases(c, canonical: Mapping[str, Iterable[str]]) -> Column:
    """Replace values equal (case-sensitively) to one of the aliases with their canonical value."""
    out = _col(c)
    for value, aliases in canonical.items():
        out = F.when(out.isin(list(aliases)), F.lit(value)).otherwise(out)
    return out


def map_containing(c, needle: str, canonical: str) -> Column:
    """Replace any value containing ``needle`` (case-sensitive substring) with ``canonical``."""
    col = _col(c)
    return F.when(col.contains(needle), F.lit(canonical)).otherwise(col)


def fill_key(c, parts: Iterable, sep: str = ", ") -> Column:
    """Keep an existing key; build a missing one from the parts joined by ``sep``, skipping NULL parts.

    Two NULL parts give the empty string.
    """
    return F.coalesce(_col(c), F.concat_ws(sep, *[_col(p) for p in parts]))
