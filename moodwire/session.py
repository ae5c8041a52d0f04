"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Clean up unreferenced checkpoints so they do not accumulate in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression doubles the time to build a scorer.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if the deployment has not set a value. These do not affect query results.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "moodwire", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session; the master and resources come from ``spark-submit`` or ``conf``."""
    settings = {**STARTUP_SETTINGS, **(conf or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
