"""Ingest of daily report files held as text lines.

Input is a DataFrame of report lines ``(path, line_no, line, arrived)``: one row per text line of
one version of one file; a version is identified by ``(path, arrived)`` and line 1 is its header.
The same frame comes from a table of landed lines or from a folder of files
(:mod:`snapcast.sources.report_files`).

The ingest follows the layout rules of the report files:

* only the latest version (largest ``arrived``) of each path counts;
* a file is read when its name ends in ``.csv`` in any case and its header, less one leading
  byte-order mark and a trailing carriage return, equals one of the layout headers exactly;
* every later line is one CSV record bound by position to its layout's columns; columns the layout
  lacks are NULL, text that does not parse as a number or timestamp is NULL;
* each row is tagged with its layout number (``ingester``) and the date in its file name.

Plan shape: the per-version table comes from two small aggregates (line counts over
``(path, arrived, line_no)`` with map-side combining, and the header text of the line-1 rows), so
it is one small row per file version. The line rows join it on ``(path, arrived)``; adaptive execution turns
that join into a broadcast when the version table is small and otherwise splits skewed paths.
Every line is parsed once with ``from_csv`` on the JVM; there is no Python in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapcast.functions.timestamps import file_date, file_name, is_csv_name, parse_timestamp
from snapcast.schema import INGESTED_COLUMNS, LAYOUTS, MAX_LAYOUT_WIDTH, REPORT_FIELDS, Layout

BOM = "\ufeff"

# CSV dialect of the report files: comma separated, double quotes, quotes doubled inside quotes,
# empty field is NULL, no trimming.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_NAMES = [f"f{i}" for i in range(MAX_LAYOUT_WIDTH)]
_FIELDS_DDL = ", ".join(f"{n} string" for n in _FIELD_NAMES)


def strip_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def strip_bom(c: Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.when(c.startswith(BOM), F.substr(c, F.lit(2))).otherwise(c)


def layout_of(header: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Layout number whose header equals the given header exactly, else NULL."""
    out = F.lit(None).cast("int")
    for layout in reversed(layouts):
        out = F.when(header == F.lit(layout.header), F.lit(layout.number)).otherwise(out)
    return out


def file_versions(lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row per file version: path, arrived, name, is_csv, header, had_bom, ingester, records.

    ``header`` is line 1 less one leading byte-order mark and one trailing carriage return, NULL
    when the version has no line 1. ``ingester`` is the layout number for CSV files with a known
    header, else NULL. ``records`` counts the version's lines after line 1.
    """
    # Line counts per version read only (path, arrived, line_no) and combine in a hash aggregate;
    # the header text comes from the line-1 rows alone, one per version.
    counts = lines.groupBy("path", "arrived").agg(F.count(F.when(F.col("line_no") > 1, 1)).alias("records"))
    firsts = (
        lines.where(F.col("line_no") == 1)
        .groupBy("path", "arrived")
        .agg(F.max("line").alias("first_line"))
    )
    versions = counts.join(firsts, ["path", "arrived"], "left").select(
        "path",
        "arrived",
        file_name(F.col("path")).alias("name"),
        strip_trailing_cr(strip_bom(F.col("first_line"))).alias("header"),
        F.col("first_line").startswith(BOM).alias("had_bom"),
        "records",
    )
    is_csv = is_csv_name(F.col("name"))
    return versions.select(
        "path",
        "arrived",
        "name",
        is_csv.alias("is_csv"),
        "header",
        "had_bom",
        F.when(is_csv, layout_of(F.col("header"), layouts)).alias("ingester"),
        "records",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version of every path from a version table (one row per path, arrived)."""
    newest = versions.groupBy("path").agg(F.max("arrived").alias("arrived"))
    return versions.join(newest, ["path", "arrived"], "left_semi")


def ingested_versions(
    lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS, versions: DataFrame | None = None
) -> DataFrame:
    """The file versions the ingest reads: latest per path, CSV name, known header.

    Columns: path, arrived, ingester, reportedDate, records (rows the version contributes).
    ``versions`` may pass in an already computed :func:`file_versions` table of the same lines.
    """
    latest = latest_versions(versions if versions is not None else file_versions(lines, layouts))
    return latest.where(F.col("ingester").isNotNull()).select(
        "path", "arrived", "ingester", file_date(F.col("name")).alias("reportedDate"), "records"
    )


def skipped_files(
    lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS, versions: DataFrame | None = None
) -> DataFrame:
    """Every path whose latest version the ingest leaves out, with the reason.

    reason is 'not csv', else 'empty' (no line 1), else 'unknown header'. Columns:
    path, reason, header, length. ``versions`` may pass in a computed :func:`file_versions` table.
    """
    table = versions if versions is not None else file_versions(lines, layouts)
    latest = latest_versions(table).where(F.col("ingester").isNull())
    reason = (
        F.when(~F.col("is_csv"), F.lit("not csv"))
        .when(F.col("header").isNull(), F.lit("empty"))
        .otherwise(F.lit("unknown header"))
    )
    return latest.select(
        "path",
        reason.alias("reason"),
        "header",
        F.length("header").cast("int").alias("length"),
    )


def _typed(text: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return text
    if sql_type == "timestamp":
        return parse_timestamp(text)
    return text.try_cast(sql_type)


def bind_fields(fields: Column, layout: Column, layouts: Sequence[Layout] = LAYOUTS) -> list[Column]:
    """Typed common-schema columns from a struct of positional string fields and a layout number."""
    out = []
    for name, sql_type in REPORT_FIELDS:
        text = F.lit(None).cast("string")
        for lay in layouts:
            if name in lay.columns:
                pos = lay.columns.index(name)
                text = F.when(layout == F.lit(lay.number), fields[_FIELD_NAMES[pos]]).otherwise(text)
        out.append(_typed(text, sql_type).alias(name))
    return out


def parse_lines(rows: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse data lines already tagged with ``ingester`` and ``reportedDate`` into typed rows.

    The result has the ingested columns in table order, then the version's path and arrived.
    """
    fields = F.from_csv(strip_trailing_cr(F.col("line")), _FIELDS_DDL, CSV_OPTIONS)
    parsed = rows.select(fields.alias("_fields"), "ingester", "reportedDate", "path", "arrived")
    return parsed.select(
        *bind_fields(F.col("_fields"), F.col("ingester"), layouts),
        "ingester",
        "reportedDate",
        "path",
        "arrived",
    )


class SkippedFilesError(ValueError):
    """Raised by a strict ingest when some file is left out."""


def ingest_lines(
    lines: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    with_source: bool = False,
    versions: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read report lines into the common typed schema, tagged with ingester and reportedDate.

    Only the latest version of each path is read, and only CSV files with a known header. Repeated
    lines and copied files stay. With ``with_source`` the result also carries the ``path`` and
    ``arrived`` of the version each row came from. ``versions`` may pass in a computed
    :func:`file_versions` table of the same lines. With ``strict`` a file the ingest would leave
    out raises :class:`SkippedFilesError` (this runs one small job over the version table);
    otherwise such files are only reported by :func:`skipped_files`.
    """
    if strict:
        sample = skipped_files(lines, layouts, versions).limit(5).collect()
        if sample:
            listed = ", ".join(f"{r.path} ({r.reason})" for r in sample)
            raise SkippedFilesError(f"files left out of the ingest, for example: {listed}")
    versions = ingested_versions(lines, layouts, versions)
    data = lines.where(F.col("line_no") > 1).select("path", "arrived", "line")
    rows = data.join(versions.drop("records"), ["path", "arrived"], "inner")
    out = parse_lines(rows, layouts)
    cols = INGESTED_COLUMNS + (["path", "arrived"] if with_source else [])
    return out.select(*cols)
