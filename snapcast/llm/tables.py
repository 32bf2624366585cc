"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.session import checkpoint_root


def kept(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the cluster's checkpoint folder and read back from there."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def joined_by_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per ``key``, whichever keys are frequent.

    Keys that more than one row in a thousand has are at most a thousand. Their rows of ``table`` go to every
    task, so the rows of such a key stay where they are; all other rows are shuffled by the key.
    """
    often = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") * 1000 > rows.count()).select(key)
    often = F.broadcast(kept(often.join(table, key)))
    rare = rows.join(often.select(key), key, "left_anti").join(table, key)
    return rare.unionByName(rows.join(often, key))


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or with underscores added until no column of ``rows`` has it (case aside)."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
