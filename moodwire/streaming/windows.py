"""Event-time window aggregations over a stream of scored posts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.labels import is_negative
from moodwire.functions.times import DAY, MICROS_PER_SECOND
from moodwire.operators.reports import summarize, with_event_date
from moodwire.sources.tables import MergeTable, Sink
from moodwire.streaming.runner import StreamSettings, append_stream, for_each_batch

WINDOW_SUMMARY = """
    window_start TIMESTAMP, window_end TIMESTAMP, total_records BIGINT, positive BIGINT,
    negative BIGINT, last_processed TIMESTAMP
"""

DAILY_FIGURES = """
    event_date DATE, platform STRING, total_records BIGINT, positive BIGINT, negative BIGINT,
    mean_score DOUBLE, last_processed TIMESTAMP
"""

MOVING_POLARITY = """
    window_start TIMESTAMP, window_end TIMESTAMP, platform STRING, posts BIGINT, negative BIGINT,
    mean_score DOUBLE
"""

_YEAR_1_TO_1970_MICROS = 1970 * 366 * DAY * MICROS_PER_SECOND


def watermarked_summary(
    posts: DataFrame,
    sink: Sink,
    settings: StreamSettings,
    window: str = "30 seconds",
    delay: str = "10 seconds",
) -> StreamingQuery:
    """Append each window's final counts once event time has passed its end by ``delay``.

    Late posts are dropped and closed windows are evicted from state. Posts whose event time is
    after their processing time are ignored, since one skewed clock could otherwise advance the
    watermark and close hours of windows.
    """
    # Spark's watermark starts in 1970, so shift event times past it by a whole number of windows.
    window_seconds = (
        F.expr(f"INTERVAL '{window}'").cast("interval second").cast("decimal(18, 6)")
    )
    window_micros = (window_seconds * MICROS_PER_SECOND).cast("bigint")
    shift = F.ceil(_YEAR_1_TO_1970_MICROS / window_micros) * window_micros

    def add_micros(column: str, micros: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(column) + micros)

    valid_posts = posts.filter(F.col("timestamp") <= F.col("processed_at"))
    watermarked = valid_posts.withColumn(
        "moved", add_micros("timestamp", shift)
    ).withWatermark("moved", delay)
    windows = _with_window_bounds(
        summarize(watermarked, [F.window("moved", window)])
    ).drop("mean_score")
    bounds = {name: add_micros(name, -shift) for name in ("window_start", "window_end")}
    return append_stream(windows.withColumns(bounds), sink, settings)


def daily_rollup_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table keyed by day and platform, using the post count as the row version."""
    keys = ["event_date", "platform"]
    return MergeTable.of_latest(spark, path, DAILY_FIGURES, keys, ["total_records"])


def daily_rollup(
    posts: DataFrame, table: MergeTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert metrics into a :func:`daily_rollup_table`; a late post updates its event date's row."""
    daily_metrics = summarize(with_event_date(posts), ["event_date", "platform"])
    return for_each_batch(daily_metrics, table.upsert, settings, "update")


def sliding_polarity_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table keyed by window and platform, using the post count as the row version."""
    keys = ["window_start", "platform"]
    return MergeTable.of_latest(spark, path, MOVING_POLARITY, keys, ["posts"])


def sliding_polarity(
    posts: DataFrame,
    table: MergeTable,
    settings: StreamSettings,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Upsert metrics into a :func:`sliding_polarity_table`; a late post updates its windows.

    There is no watermark, so state grows with the time range covered but not with traffic.
    """
    window_metrics = posts.groupBy(
        F.window("timestamp", window, slide), "platform"
    ).agg(
        F.count("*").alias("posts"),
        F.count_if(is_negative()).alias("negative"),
        F.avg("sentiment_score").alias("mean_score"),
    )
    return for_each_batch(
        _with_window_bounds(window_metrics), table.upsert, settings, "update"
    )


def _with_window_bounds(windows: DataFrame) -> DataFrame:
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windows.select(*bounds, "*").drop("window")
