"""Cleaning of the typed report table: country aliases folded, missing location keys filled, update date derived.

Cleaning is row-wise: it adds no shuffle and drops no row, and applying it twice gives the same
table as applying it once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapcast.functions.cleaning import fill_key, map_aliases, map_containing
from snapcast.functions.timestamps import utc_date

# Exact spellings folded into one canonical country name.
COUNTRY_ALIASES: Mapping[str, tuple[str, ...]] = {"South Korea": ("Republic of Korea", "Korea, South")}

# Any country containing the first text (case-sensitive) becomes the second.
COUNTRY_CONTAINS: tuple[tuple[str, str], ...] = (("China", "China"),)


def clean_country(
    c="country",
    aliases: Mapping[str, Iterable[str]] = COUNTRY_ALIASES,
    contains: Iterable[tuple[str, str]] = COUNTRY_CONTAINS,
) -> Column:
    """The cleaned country: exact aliases first, then substring rules, in order."""
    out = map_aliases(c, aliases)
    for needle, canonical in contains:
        out = map_containing(out, needle, canonical)
    return out


def clean_reports(
    df: DataFrame,
    aliases: Mapping[str, Iterable[str]] = COUNTRY_ALIASES,
    contains: Iterable[tuple[str, str]] = COUNTRY_CONTAINS,
    key_col: str = "combinedKey",
    key_parts: tuple[str, ...] = ("state", "country"),
    time_col: str = "lastUpdate",
    date_col: str = "date",
) -> DataFrame:
    """Fold country aliases, fill a NULL location key from state and cleaned country, add the UTC date.

    An existing key is kept as it is; NULL parts of a new key are left out, so two NULL parts give ''.
    """
    country = clean_country("country", aliases, contains)
    parts = [country if p == "country" else F.col(p) for p in key_parts]
    return df.withColumns(
        {
            "country": country,
            key_col: fill_key(key_col, parts),
            date_col: utc_date(time_col),
        }
    )


def raw_country_candidates(
    target: str,
    aliases: Mapping[str, Iterable[str]] = COUNTRY_ALIASES,
    contains: Iterable[tuple[str, str]] = COUNTRY_CONTAINS,
) -> Column:
    """A predicate on the raw country that holds for every row whose cleaned country is ``target``.

    It is a superset test made of equality, IN and substring tests, so Spark pushes it into the
    Parquet scan; filter on the cleaned value afterwards for the exact set.
    """
    raw = F.col("country")
    values = {target, *aliases.get(target, ())}
    pred = raw.isin(sorted(values))
    for needle, canonical in contains:
        if canonical == target:
            pred = pred | raw.contains(needle)
    return pred
