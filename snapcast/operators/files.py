"""Statistics of report file versions: arrival lag, revisions and per-file record counts.

All work on the report lines ``(path, line_no, line, arrived)`` and reduce them to one row per
file or per file version with map-side combined aggregates before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.functions.timestamps import file_date, file_name, utc_date


def file_dates(lines: DataFrame) -> DataFrame:
    """One row per distinct path: path, name, reportedDate (from the name, NULL when not a date)."""
    paths = lines.select("path").distinct()
    name = file_name(F.col("path"))
    return paths.select("path", name.alias("name"), file_date(name).alias("reportedDate"))


def arrival_lag(lines: DataFrame) -> DataFrame:
    """Per dated path: reportedDate, first_arrived, versions and lag_days from report date to first arrival."""
    per_path = lines.groupBy("path").agg(
        F.min("arrived").alias("first_arrived"),
        F.count_distinct("arrived").alias("versions"),
    )
    dated = per_path.withColumn("reportedDate", file_date(file_name(F.col("path"))))
    return dated.where(F.col("reportedDate").isNotNull()).select(
        "path",
        "reportedDate",
        "first_arrived",
        "versions",
        F.datediff(utc_date("first_arrived"), F.col("reportedDate")).cast("int").alias("lag_days"),
    )


def revised_files(lines: DataFrame) -> DataFrame:
    """Paths with two or more versions: path, versions, first_arrived, last_arrived."""
    per_path = lines.groupBy("path").agg(
        F.count_distinct("arrived").alias("versions"),
        F.min("arrived").alias("first_arrived"),
        F.max("arrived").alias("last_arrived"),
    )
    return per_path.where(F.col("versions") >= 2)


def revision_changes(lines: DataFrame) -> DataFrame:
    """For every revised path, the number of line numbers whose text differs between its first and
    latest version; a line present in only one of them counts as changed.

    Only the lines of revised paths take part: they are picked by a join with the small table of
    revised paths, then the two versions are outer-joined on (path, line_no).
    """
    revised = revised_files(lines)
    first = lines.join(
        revised.select("path", F.col("first_arrived").alias("arrived")), ["path", "arrived"], "left_semi"
    ).select("path", "line_no", F.col("line").alias("old_line"))
    last = lines.join(
        revised.select("path", F.col("last_arrived").alias("arrived")), ["path", "arrived"], "left_semi"
    ).select("path", "line_no", F.col("line").alias("new_line"))
    changed = (
        first.join(last, ["path", "line_no"], "full_outer")
        .groupBy("path")
        .agg(F.count(F.when(~F.col("old_line").eqNullSafe(F.col("new_line")), 1)).alias("changed_lines"))
    )
    return revised.join(changed, "path", "left").select(
        "path",
        "versions",
        "first_arrived",
        "last_arrived",
        F.coalesce(F.col("changed_lines"), F.lit(0)).cast("bigint").alias("changed_lines"),
    )
