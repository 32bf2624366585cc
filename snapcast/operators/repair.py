"""Repair of cumulative counts that fall, jump or go missing through reporting errors.

A cumulative count can't fall. Where a series does, it is replaced by the non-decreasing series closest to it, which leaves
single dips and spikes without effect on the days around them. One series has a value per report date, so the span of dates
bounds what one call works on, however many rows were reported.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from snapcast.operators.series import day_index, delta, series_window

LOCATION = ("country", "state", "fips", "latitude", "longitude")
LONGEST_GAP = 7


def nearest_rising(values: Sequence[int]) -> list[int]:
    """The non-decreasing series whose absolute differences from ``values`` have the smallest sum; of several, the highest everywhere.

    From the last value to the first, the heap's least entry is the highest best value for that place if nothing before it
    mattered. The values before then lift those that would lie below them.
    """
    heap: list[int] = []
    best = []
    for value in reversed(values):
        heapq.heappush(heap, value)
        if heap[0] < value:
            heapq.heapreplace(heap, value)
        best.append(heap[0])
    return list(accumulate(reversed(best), max))


@F.arrow_udf(ArrayType(LongType()))
def _risen(series: pa.Array) -> pa.Array:
    return pa.array([nearest_rising(x) for x in series.to_pylist()], pa.list_(pa.int64()))


def with_repaired(df: DataFrame, keys: Sequence[str], value: str, to: str = "repaired", date_col: str = "reportedDate") -> DataFrame:
    """``df``'s keys, dates and values with the repaired value in ``to`` and the key's next date in ``next_date`` (null on the last).

    ``df`` has one row per key and date, without null dates or values; null keys are keys like any other.
    """
    series = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(date_col, F.col(value).cast("bigint").alias(value)))).alias("series"))
    dates, values = F.col("series")[date_col], F.col("series")[value]
    columns = series.select(*keys, dates.alias("dates"), values.alias("given"), _risen(values).alias("risen"))
    rows = columns.select(*keys, F.inline(F.arrays_zip("dates", "given", "risen", F.slice("dates", 2, F.size("dates")).alias("following"))))
    return rows.toDF(*keys, date_col, value, to, "next_date")


def repaired_counts(reports: DataFrame, keys: Sequence[str] = LOCATION, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """Every location's cumulative cases by report date, ``reported`` and ``repaired``.

    ``reports`` are cleaned report rows; equal ones count once, and those without country, date or count are left out. Where a
    location's next report is at most ``longest_gap`` days away, the days between are filled in with the count before them and
    nothing in ``reported``.
    """
    complete = reports.where("country is not null and reportedDate is not null and confirmed is not null").distinct()
    daily = complete.groupBy(*keys, "reportedDate").agg(F.sum("confirmed").alias("reported"))
    rows = with_repaired(daily, keys, "reported")
    close = F.datediff("next_date", "reportedDate").between(2, longest_gap)
    last = F.when(close, F.date_sub("next_date", 1)).otherwise(F.col("reportedDate"))
    filled = rows.withColumn("day", F.explode(F.sequence("reportedDate", last)))
    reported = F.when(F.col("day") == F.col("reportedDate"), F.col("reported"))
    return filled.select(*keys, F.col("day").alias("reportedDate"), reported.alias("reported"), "repaired")


def repaired_series(counts: DataFrame, threshold: int = 5) -> DataFrame:
    """Every country's daily new cases from the repaired counts of its locations.

    The sum over the locations falls where one stops reporting, so it is repaired like a location's count. The series
    begins when it reaches ``threshold``; ``new`` is never negative and sums to the last ``confirmed``.
    """
    totals = counts.groupBy("country", "reportedDate").agg(F.count("*").alias("locations"), F.sum("repaired").alias("total"))
    risen = with_repaired(totals, ["country"], "total", to="confirmed").drop("next_date")
    by_date = series_window("country")
    kept = risen.where(F.col("confirmed") >= threshold).withColumns({"day": day_index("reportedDate", by_date), "new": delta("confirmed", by_date)})
    joined = kept.join(totals.drop("total"), ["country", "reportedDate"])
    return joined.select("country", "reportedDate", "locations", "total", "confirmed", "day", "new")
