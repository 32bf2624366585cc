"""Parsing of report timestamps and file-name dates, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text forms found in report files, tried in this order, each with the shape of text it
# can read. A two-digit year is 20yy.
REPORT_TIME_FORMATS: tuple[tuple[str, str], ...] = (
    ("M/d/yy H:mm", r"^\d{1,2}/\d{1,2}/\d{2} "),
    ("M/d/yyyy H:mm", r"^\d{1,2}/\d{1,2}/\d{4} "),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T"),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} "),
)

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, formats: Sequence[tuple[str, str | None]] = REPORT_TIME_FORMATS) -> Column:
    """First format that parses the whole text wins; text none parses is NULL.

    Each format is tried only on text of its shape (a regular expression, or None for any text),
    which spares the parser a failed attempt per row and format. The text is read as UTC whatever
    the session time zone: an explicit zero offset is appended and parsed with the ``X`` letter.
    """
    raw = _col(c)
    text = F.concat(raw, F.lit("Z"))
    out = F.lit(None).cast("timestamp")
    for fmt, shape in reversed(list(formats)):
        parsed = F.try_to_timestamp(text, F.lit(fmt + "X"))
        attempt = parsed if shape is None else F.when(raw.rlike(shape), parsed)
        out = F.coalesce(attempt, out)
    return out


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    day = F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def file_name(path) -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_date(name, pattern: str = "MM-dd-yyyy") -> Column:
    """Report date from the first ten characters of a file name; NULL when they are not a date."""
    head = _col(name)
    return F.when(F.length(head) >= 10, F.try_to_date(F.substring(head, 1, 10), pattern))


def is_csv_name(name) -> Column:
    """True when a file name ends in '.csv' in any case."""
    return F.lower(_col(name)).endswith(".csv")
