"""snapcast: turn messy periodic report files into clean tables, daily series and forecasts on Spark.

The package is a set of plain functions over Spark DataFrames and Columns:

* ``snapcast.sources``   -- readers: report lines or files to the common typed report table, CSV helpers.
* ``snapcast.functions`` -- Column expressions: timestamp and file-name parsing, alias folding, price rules.
* ``snapcast.operators`` -- DataFrame operators: cleaning, quality rules, series, profiling, chunking, audits.
* ``snapcast.models``    -- lasso and boosted-tree regression on MLlib and grouped pandas.
* ``snapcast.plans``     -- whole jobs over a folder of tables, one function per job.
* ``snapcast.streaming`` -- incremental ingest and continuously maintained totals and series.
"""

__version__ = "0.1.0"
