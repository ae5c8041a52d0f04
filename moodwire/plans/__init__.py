"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

A query runs one job or report against the tables defined in :mod:`moodwire.sources.datasets`.
Input tables are never modified: all output goes to a new directory under ``spark.checkpoint.dir``.
Queries expressible in SQL have a DuckDB reference statement, ``<QUERY_NAME>_SQL``, in the same
module, and the tests compare the two results.
"""
