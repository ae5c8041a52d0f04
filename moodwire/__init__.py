"""Streaming sentiment analytics for short posts, on Apache Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations,
``sources`` reads and writes topics and tables, ``streaming`` starts the long-running jobs,
``models`` trains on labelled posts, and ``plans`` runs each job over a directory of tables.
"""

__version__ = "0.1.0"
