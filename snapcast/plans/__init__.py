"""Whole jobs over a folder of Parquet tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the job's result as a DataFrame. Constants ending in
``_SQL`` are DuckDB statements over the same tables (registered as views under their names) that
state what the job beside them returns; the tests compare the two.
"""
