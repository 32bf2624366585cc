"""DataFrame operators. Each takes and returns DataFrames and adds only built-in Spark expressions."""

from snapcast.operators.audit import alias_audit, duplicate_rows, layout_row_counts, report_lag_histogram, stale_rows
from snapcast.operators.chunks import chunk_summary, with_chunk, write_chunks
from snapcast.operators.cleaning import clean_country, clean_reports, raw_country_candidates
from snapcast.operators.estimates import approx_distinct, approx_quantiles
from snapcast.operators.files import arrival_lag, file_dates, revised_files, revision_changes
from snapcast.operators.profiling import (
    column_cardinalities,
    column_report,
    least_frequent,
    most_frequent,
    preview,
    profile_value_counts,
    sample_rows,
    table_profile,
    value_counts,
)
from snapcast.operators.quality import (
    enforce_rules,
    enforce_with_sql,
    price_rules,
    rejected_rows,
    rejection_summary,
    rule_values,
    split_by_rules,
    tag_rejections,
)
from snapcast.operators.series import (
    daily_series,
    downward_corrections,
    latest_totals,
    layout_lists,
    series_gaps,
    series_starts,
    snapshot_totals,
    weekly_totals,
    with_anchors,
)

__all__ = [
    "alias_audit",
    "duplicate_rows",
    "layout_row_counts",
    "report_lag_histogram",
    "stale_rows",
    "chunk_summary",
    "with_chunk",
    "write_chunks",
    "clean_country",
    "clean_reports",
    "raw_country_candidates",
    "approx_distinct",
    "approx_quantiles",
    "arrival_lag",
    "file_dates",
    "revised_files",
    "revision_changes",
    "column_cardinalities",
    "column_report",
    "least_frequent",
    "most_frequent",
    "preview",
    "profile_value_counts",
    "sample_rows",
    "table_profile",
    "value_counts",
    "enforce_rules",
    "enforce_with_sql",
    "price_rules",
    "rejected_rows",
    "rejection_summary",
    "rule_values",
    "split_by_rules",
    "tag_rejections",
    "daily_series",
    "downward_corrections",
    "latest_totals",
    "layout_lists",
    "series_gaps",
    "series_starts",
    "snapshot_totals",
    "weekly_totals",
    "with_anchors",
]
