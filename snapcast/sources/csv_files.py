"""CSV file readers and writer.

Readers cover the ways report and check files are read: with inferred types, every column as text,
and headerless with positional columns renamed. The writer keeps text exactly (no trimming) and
doubles quotes inside quoted fields, so written files read back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Writer options that keep text exactly: quotes doubled inside quoted fields, no trimming.
EXACT_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headed CSV files (a file, a folder or a glob) under one schema inferred from their values."""
    return spark.read.options(header="true", inferSchema="true", **EXACT_TEXT_OPTIONS).csv(path)


def read_csv_strings(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headed CSV files with every column kept as text; quoted fields may hold line breaks.

    An empty field and an empty quoted field both read as NULL.
    """
    return spark.read.options(header="true", multiLine="true", **EXACT_TEXT_OPTIONS).csv(path)


def read_headerless(spark: SparkSession, path: str | Sequence[str], names: Sequence[str]) -> DataFrame:
    """Headerless CSV files with inferred types; positional columns ``_c0``, ``_c1``, … take ``names``.

    Line ends may be LF, CRLF or a lone CR; an empty field is NULL and the text NaN a NaN.
    """
    df = spark.read.options(header="false", inferSchema="true", **EXACT_TEXT_OPTIONS).csv(path)
    return df.withColumnsRenamed({f"_c{i}": n for i, n in enumerate(names)})


def write_csv(df: DataFrame, path: str, header: bool = True, line_sep: str = "\n", mode: str = "errorifexists") -> None:
    """Write a DataFrame as CSV text, one part file per task, keeping text exactly.

    NULL is written as an empty field and the empty string as an empty quoted field.
    """
    (
        df.write.mode(mode)
        .options(header=str(header).lower(), lineSep=line_sep, **EXACT_TEXT_OPTIONS)
        .csv(path)
    )
