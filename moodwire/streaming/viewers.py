"""Streaming jobs that consume the scored topic for live views and downstream systems."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.feed import format_feed_lines, get_viewable_posts
from moodwire.operators.parsing import parse_scored_posts
from moodwire.schemas import PARTITION_OFFSET_COLUMNS, REQUIRED_COLUMNS, STORED_COLUMNS
from moodwire.sources.tables import Sink, Table
from moodwire.sources.transports import MessageSource
from moodwire.streaming.runner import (
    StreamSettings,
    append_stream,
    follow,
    for_each_batch,
)

DECODED_POST_SCHEMA = """
    topic_partition BIGINT, topic_offset BIGINT, readable BOOLEAN, id STRING, user STRING,
    text STRING, platform STRING, timestamp TIMESTAMP, sentiment_score DOUBLE,
    processed_at TIMESTAMP
"""

FEED_ENTRY_SCHEMA = """
    topic_partition BIGINT, topic_offset BIGINT, user STRING, sentiment_score DOUBLE,
    label STRING, preview STRING, line STRING
"""

DASHBOARD_SCHEMA = """
    label STRING, posts BIGINT, score_sum DOUBLE, share DOUBLE, total_posts BIGINT,
    mean_score DOUBLE
"""

DASHBOARD_INTERVAL = "30 seconds"


def read_scored_stream(source: MessageSource, settings: StreamSettings) -> DataFrame:
    """Read the scored topic as a stream of typed posts; ``readable`` is false if malformed."""
    posts = parse_scored_posts(follow(source, settings))
    return posts.select(*PARTITION_OFFSET_COLUMNS, "readable", *STORED_COLUMNS)


def read_valid_scored_stream(
    source: MessageSource, settings: StreamSettings
) -> DataFrame:
    """Read the scored topic, dropping posts that lack a field the warehouse table requires."""
    required = [*REQUIRED_COLUMNS, "sentiment_score", "processed_at"]
    return (
        read_scored_stream(source, settings)
        .dropna(subset=required)
        .select(*STORED_COLUMNS)
    )


def live_feed(
    source: MessageSource,
    sink: Sink,
    settings: StreamSettings,
    lines_only: bool = False,
) -> StreamingQuery:
    """Write a labelled, aligned feed line for every readable message as it arrives."""
    detail_columns = (
        []
        if lines_only
        else [*PARTITION_OFFSET_COLUMNS, "user", "sentiment_score", "label", "preview"]
    )
    entries = format_feed_lines(follow(source, settings)).select(
        *detail_columns, "line"
    )
    return append_stream(entries, sink, settings)


def live_dashboard(
    source: MessageSource, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Overwrite ``table`` with the running totals per label on each micro-batch."""
    totals = (
        get_viewable_posts(follow(source, settings))
        .groupBy("label")
        .agg(F.count("*").alias("posts"), F.sum("sentiment_score").alias("score_sum"))
    )

    def write_snapshot(label_totals: DataFrame, load_id: str) -> None:
        snapshot = label_totals.agg(
            F.collect_list(F.struct("label", "posts", "score_sum")).alias("labels"),
            F.sum("posts").alias("total_posts"),
            (F.sum("score_sum") / F.sum("posts")).alias("mean_score"),
        ).select(F.inline("labels"), "total_posts", "mean_score")
        table.replace(
            snapshot.withColumn("share", F.col("posts") / F.col("total_posts")), load_id
        )

    interval = settings.interval or DASHBOARD_INTERVAL
    # One partition is enough: the state is three rows, and each task pre-aggregates its input.
    settings = replace(settings, interval=interval, state_partitions=1)
    return for_each_batch(totals, write_snapshot, settings, "complete")
