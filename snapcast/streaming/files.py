"""Keep the report store current from a landing folder of raw report files.

New files in the folder are read as text by Spark's file stream; every micro-batch is turned
into report lines (first line of each file found as in :func:`snapcast.sources.report_files.lines_from_text`)
and logged into a :class:`snapcast.streaming.reports.ReportStore`.

A file stream picks up new paths only, so each delivery lands in a folder of its own: ``<folder>/<delivery>/<path>``. A file is
known by its path below the delivery, whichever brought it, so a revision replaces the version before. The time at which a
file was written is its ``arrived`` and orders its versions; of equal times the later delivery counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapcast.sources.report_files import lines_from_text, text_with_origin
from snapcast.sources.storage import file_system
from snapcast.streaming.reports import ReportStore


def report_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of landed report file lines with their file of origin."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return text_with_origin(reader.option("recursiveFileLookup", "true").load(folder))


def delivered_lines(text: DataFrame, folder: str) -> DataFrame:
    """Report lines whose ``path`` is the place below the delivery. If one batch has a file twice with the same time, the delivery whose name is last counts."""
    _, place = file_system(text.sparkSession, folder)
    base = place.toUri().getPath().rstrip("/") + "/"
    below = F.expr("substr(path, instr(path, base) + length(base))")
    lines = lines_from_text(text).withColumn("base", F.lit(base)).withColumn("below", below)
    lines = lines.withColumns({"delivery": F.substring_index("below", "/", 1), "path": F.expr("substr(below, instr(below, '/') + 1)")}).drop("base", "below")
    last = lines.groupBy("path", "arrived").agg(F.max("delivery").alias("delivery"))
    return lines.join(last, ["path", "arrived", "delivery"], "left_semi").drop("delivery")


def start_report_file_stream(
    spark: SparkSession,
    folder: str,
    store: ReportStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start logging every newly landed report file into ``store``; resumes from ``checkpoint``."""
    first = store.first_batch(spark, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply_batch(delivered_lines(batch, folder), first + batch_id)

    writer = (
        report_file_stream(spark, folder, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
