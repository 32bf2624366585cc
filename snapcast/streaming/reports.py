"""Keep the report table, the country totals and the daily series current as file versions arrive.

The input is a stream of report lines ``(path, line_no, line, arrived)`` in which all lines of one
file version arrive together (any streaming source: a landing folder of Parquet or text, a message
bus). Each micro-batch, handled in ``foreachBatch``, appends three logs to a store folder, each
under its own ``batch_id=<n>`` folder:

* ``versions``: every file version seen (path, arrived, ingester), skipped files included;
* ``rows``: the ingested rows of the batch's newest version of each path, with lineage;
* ``contrib``: those rows cleaned and summed per version, country and report date, in folders by share of the countries;
* ``countries``: the countries that each path has ever had.

The current state is read, not rewritten: for each path only the newest version over all logged
versions counts, so a revision replaces (and retracts the contribution of) the older version, a
version older than one already applied changes nothing, and a late file counts like any other.

Delivery: the stream's checkpoint records which input was committed. A micro-batch that runs again
after a failure writes the same content to the same ``batch_id`` folder with overwrite, so a
replay neither loses nor duplicates a version. The totals and the series are computed from the
contribution log, which holds one row per version, country and date rather than raw rows.

Published series: a batch changes the series of those countries only that its files have or had in an earlier version. Their series
are computed anew from their own shares of the contribution log and written; those of all other countries stay as published.

Compaction (``compact``) writes the current state up to the newest logged batch as a snapshot;
later reads take the newest complete snapshot plus only the batch folders after it (the
``batch_id`` partition filter prunes the rest), so reads stop growing with superseded versions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapcast.functions.timestamps import file_date
from snapcast.operators.cleaning import clean_reports
from snapcast.operators.series import daily_series
from snapcast.schema import CLEAN_COLUMNS, INGESTED_COLUMNS, INGESTED_FIELDS, MEASURES, struct_of
from snapcast.sources.report_lines import file_versions, latest_versions, parse_lines
from snapcast.sources.storage import file_system, names_in, place_note, read_note

_VERSION_COLS = ["path", "arrived", "ingester"]
VERSION_KEY = ["path", "arrived", "batch_id"]
COUNTRY_SHARES = 64
# Stated rather than read from the files: a batch without any country writes none.
_CONTRIB_DDL = ", ".join(
    ["path string, arrived timestamp, country string, reportedDate date, date date", *(f"{m} bigint" for m in MEASURES), "reports bigint, share int"]
)


def _share(country: Column) -> Column:
    return F.pmod(F.crc32(country), F.lit(COUNTRY_SHARES)).cast("int").alias("share")


def _spread(lines: DataFrame) -> DataFrame:
    """``lines`` in at least as many parts as the cluster has cores."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines if lines.rdd.getNumPartitions() >= cores else lines.repartition(cores)


class ReportStore:
    """A folder holding the version, row and contribution logs of a report stream.

    With ``keep_series`` every micro-batch also writes the daily series of the countries it touches under its batch id, so readers
    of :meth:`published_series` get finished rows that already reflect late and revised files. The first such batch, and one
    that follows batches applied without ``keep_series``, writes the series of all countries.
    """

    def __init__(self, root: str, keep_series: bool = False):
        self.root = root
        self.keep_series = keep_series

    def _path(self, log: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.root, log)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    # writing --------------------------------------------------------------------------------

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Log one micro-batch of report lines; idempotent per batch id.

        The version log is written last. It marks the batch as complete: readers and compaction
        ignore the rows of a batch without it, and a restart writes such a batch again.

        The lines of a batch are spread over all cores, even where they arrive in one file, and stay where they are: the table
        of file versions, one short row each, is made once and goes to every task.
        """
        batch = _spread(batch).persist()
        versions = file_versions(batch).coalesce(batch.sparkSession.sparkContext.defaultParallelism).persist()
        try:
            newest = latest_versions(versions).where(F.col("ingester").isNotNull())
            data = batch.where(F.col("line_no") > 1).select("path", "arrived", "line")
            tagged = data.join(
                F.broadcast(newest.select("path", "arrived", "ingester", file_date(F.col("name")).alias("reportedDate"))),
                ["path", "arrived"],
                "inner",
            )
            rows = parse_lines(tagged).persist()
            try:
                rows.write.mode("overwrite").parquet(self._path("rows", batch_id))
                sums = self._contributions(rows).withColumn("share", _share(F.col("country")))
                sums.repartition("share").write.mode("overwrite").partitionBy("share").parquet(self._path("contrib", batch_id))
                written = batch.sparkSession.read.schema(_CONTRIB_DDL).parquet(self._path("contrib", batch_id))
                written.select("path", "country").distinct().write.mode("overwrite").parquet(self._path("countries", batch_id))
                versions.select(*_VERSION_COLS).write.mode("overwrite").parquet(self._path("versions", batch_id))
            finally:
                rows.unpersist()
        finally:
            versions.unpersist()
            batch.unpersist()
        if self.keep_series:
            self._publish_series(batch.sparkSession, batch_id)

    def _publish_series(self, spark: SparkSession, batch_id: int) -> None:
        """Write the series that the batch changes, or all of them where the batch before did not publish any."""
        published = self._last_series(spark, before=batch_id)
        if published is None or published != self._last_complete(spark, "versions", "batch_id=", before=batch_id):
            self.current_series(spark).write.mode("overwrite").parquet(self._path("whole_series", batch_id))
            return
        paths = spark.read.parquet(self._path("versions", batch_id)).select("path")
        touched = self._log(spark, "countries").join(paths, "path", "left_semi").select("country").distinct()
        # A country that has lost its last row keeps one without a date, so that its former series no longer counts.
        touched.join(self.series_of(spark, touched), "country", "left").write.mode("overwrite").parquet(self._path("series", batch_id))

    @staticmethod
    def _contributions(rows: DataFrame) -> DataFrame:
        cleaned = clean_reports(rows)
        kept = cleaned.where(F.col("country").isNotNull() & F.col("reportedDate").isNotNull())
        return kept.groupBy("path", "arrived", "country", "reportedDate").agg(
            F.min("date").alias("date"),
            *[F.sum(m).alias(m) for m in MEASURES],
            F.count(F.lit(1)).alias("reports"),
        )

    # reading --------------------------------------------------------------------------------

    def _exists(self, spark: SparkSession, path: str) -> bool:
        fs, hpath = file_system(spark, path)
        return bool(fs.exists(hpath))

    def _snapshot(self, spark: SparkSession) -> int | None:
        """Newest complete snapshot: the last batch id it covers, or None."""
        return self._last_complete(spark, "snapshots", "upto=", "versions")

    def _last_complete(self, spark: SparkSession, folder: str, prefix: str, *inner: str, before: int | None = None) -> int | None:
        """The greatest number, below ``before`` if given, among the subfolders ``<prefix><number>`` whose write has ended."""
        base = os.path.join(self.root, folder)
        numbers = sorted((int(x[len(prefix):]) for x in names_in(spark, base) if x.startswith(prefix)), reverse=True)
        complete = (k for k in numbers if self._exists(spark, os.path.join(base, f"{prefix}{k}", *inner, "_SUCCESS")))
        return next((k for k in complete if before is None or k < before), None)

    def _last_series(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The newest batch whose series are published."""
        last = (self._last_complete(spark, log, "batch_id=", before=before) for log in ("series", "whole_series"))
        return max((k for k in last if k is not None), default=None)

    def first_batch(self, spark: SparkSession, checkpoint: str) -> int:
        """The store's number for batch 0 of the stream with this checkpoint.

        A checkpoint counts its batches from 0. So that a new one on a store that already has batches neither writes over them nor
        is passed over as older than the snapshot, it is given a token and the store notes where its numbers begin.
        """
        token = read_note(spark, os.path.join(checkpoint, "store-token"))
        if token is None:
            if names_in(spark, os.path.join(checkpoint, "commits")):
                return 0  # a stream that began before tokens were given
            last = max(self._last_complete(spark, "versions", "batch_id=") or 0, self._snapshot(spark) or 0)
            used = bool(names_in(spark, self._path("versions")) or names_in(spark, os.path.join(self.root, "snapshots")))
            token = uuid.uuid4().hex
            place_note(spark, os.path.join(self.root, "streams", token), str(last + 1 if used else 0))
            place_note(spark, os.path.join(checkpoint, "store-token"), token)
        first = read_note(spark, os.path.join(self.root, "streams", token))
        if first is None:
            raise ValueError(f"checkpoint {checkpoint} belongs to another store than {self.root}")
        return int(first)

    def _log(self, spark: SparkSession, log: str) -> DataFrame | None:
        """A log's rows with their batch: the newest snapshot's copy (batch -1) plus the batch folders after it."""
        upto = self._snapshot(spark)
        parts = []
        stated = _CONTRIB_DDL if log == "contrib" else None
        read = lambda path, more="": (spark.read.schema(stated + more) if stated else spark.read).parquet(path)
        if upto is not None:
            parts.append(read(os.path.join(self.root, "snapshots", f"upto={upto}", log)).withColumn("batch_id", F.lit(-1)))
        if self._exists(spark, self._path(log)):
            batches = read(self._path(log), ", batch_id int")
            if upto is not None:
                batches = batches.where(F.col("batch_id") > F.lit(upto))
            parts.append(batches)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _newest(self, spark: SparkSession) -> DataFrame:
        """The newest version of each path. Of one that was delivered twice, the later batch counts."""
        versions = self._log(spark, "versions")
        return versions.groupBy("path").agg(F.max(F.struct("arrived", "batch_id")).alias("version")).select("path", "version.*")

    def current_rows(self, spark: SparkSession, with_lineage: bool = False) -> DataFrame:
        """The ingested report table: rows of the newest version of every path."""
        rows = self._log(spark, "rows")
        if rows is None:
            return _empty(spark, INGESTED_COLUMNS)
        current = rows.join(self._newest(spark), VERSION_KEY, "left_semi")
        cols = INGESTED_COLUMNS + (["path", "arrived"] if with_lineage else [])
        return current.select(*cols)

    def current_contributions(self, spark: SparkSession) -> DataFrame:
        contrib = self._log(spark, "contrib")
        return contrib.join(self._newest(spark), VERSION_KEY, "left_semi").drop("batch_id", "share")

    def current_totals(self, spark: SparkSession) -> DataFrame:
        """Per cleaned country and report date: earliest date, sums of the measures, row count."""
        contrib = self.current_contributions(spark)
        return contrib.groupBy("country", "reportedDate").agg(
            F.min("date").alias("date"),
            *[F.sum(m).alias(m) for m in MEASURES],
            F.sum("reports").alias("reports"),
        )

    def current_series(self, spark: SparkSession) -> DataFrame:
        """Every country's daily new-case series over the current table.

        Summing per-version partial sums gives the same totals as summing the rows themselves.
        """
        return daily_series(self.current_contributions(spark))

    def series_of(self, spark: SparkSession, countries: DataFrame) -> DataFrame:
        """The daily series of the given countries (column ``country``). Only their shares of the contributions are read."""
        shares = [r[0] for r in countries.select(_share(F.col("country"))).distinct().collect()]
        contrib = self._log(spark, "contrib").where(F.col("share").isin(shares)).join(countries, "country", "left_semi")
        return daily_series(contrib.join(self._newest(spark), VERSION_KEY, "left_semi"))

    def published_series(self, spark: SparkSession) -> DataFrame:
        """Every country's series as the newest batch left it (requires ``keep_series``)."""
        last = self._last_series(spark)
        whole = self._last_complete(spark, "whole_series", "batch_id=")
        series = spark.read.parquet(self._path("whole_series", whole))
        later = [x for x in names_in(spark, self._path("series")) if whole < int(x.removeprefix("batch_id=")) <= last]
        if not later:
            return series
        base = self._path("series")
        changed = spark.read.option("basePath", base).parquet(*(os.path.join(base, x) for x in later))
        series = series.withColumn("batch_id", F.lit(whole)).unionByName(changed)
        newest = series.groupBy("country").agg(F.max("batch_id").alias("batch_id"))
        return series.join(newest, ["country", "batch_id"], "left_semi").where(F.col("reportedDate").isNotNull()).drop("batch_id")

    def current_clean_rows(self, spark: SparkSession) -> DataFrame:
        return clean_reports(self.current_rows(spark)).select(*CLEAN_COLUMNS)

    # compaction -----------------------------------------------------------------------------

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current state up to the newest logged batch as a snapshot; returns its batch id.

        Rows and contributions keep only the newest version of each path; the version log keeps
        one row per path. The version log is written last, so its ``_SUCCESS`` marks the snapshot
        complete; an unfinished snapshot is ignored by readers. Published series are written as one table, too.
        """
        if not self._exists(spark, self._path("versions")):
            return None
        upto = spark.read.parquet(self._path("versions")).agg(F.max("batch_id")).first()[0]
        target = os.path.join(self.root, "snapshots", f"upto={upto}")
        if self._exists(spark, os.path.join(target, "versions", "_SUCCESS")):
            return upto
        if self._last_series(spark) == upto != self._last_complete(spark, "whole_series", "batch_id="):
            self.published_series(spark).write.mode("overwrite").parquet(self._path("whole_series", upto))
        newest = self._newest(spark)
        for log, by in (("rows", []), ("contrib", ["share"])):
            data = self._log(spark, log).join(newest, VERSION_KEY, "left_semi").drop("batch_id")
            (data.repartition(*by) if by else data).write.mode("overwrite").partitionBy(*by).parquet(os.path.join(target, log))
        self._log(spark, "countries").select("path", "country").distinct().write.mode("overwrite").parquet(os.path.join(target, "countries"))
        versions = self._log(spark, "versions").join(newest, VERSION_KEY, "left_semi").drop("batch_id")
        versions.write.mode("overwrite").parquet(os.path.join(target, "versions"))
        return upto


def _empty(spark: SparkSession, cols) -> DataFrame:
    fields = [f for f in INGESTED_FIELDS if f[0] in cols]
    return spark.createDataFrame([], struct_of(fields))


def start_report_stream(
    lines: DataFrame,
    store: ReportStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that logs every micro-batch of ``lines`` into ``store``.

    ``available_now`` processes what has arrived and stops (a scheduled run); otherwise it runs
    continuously with ``processing_time`` triggers. Restarting with the same checkpoint resumes
    after the last committed batch; a new checkpoint reads its source anew, which changes nothing that is already stored.
    """
    first = store.first_batch(lines.sparkSession, checkpoint)
    writer = lines.writeStream.foreachBatch(lambda batch, number: store.apply_batch(batch, first + number)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
