"""Replay stored rows through a streaming job in batches.

Used to bootstrap a stateful job from historical data, or to test it before deployment.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.sources.folders import Folder

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class ReplayFeed:
    """Rows to replay into directory ``path`` in ``spans`` batches, split by ``arrival`` time."""

    path: str
    rows: DataFrame
    arrival: str
    spans: int = REPLAY_BATCHES


def assign_arrival_span(df: DataFrame, arrival_col: str, num_spans: int) -> Column:
    """Return each row's zero-based span index, based on approximate quantiles of arrival time.

    ``arrival_col`` must be non-null. Rows with the same timestamp share a span, so some spans
    may be empty.
    """
    quantiles = [i / num_spans for i in range(1, num_spans + 1)]
    arrival_micros = F.unix_micros(arrival_col)
    upper_bounds = df.agg(
        F.percentile_approx(arrival_micros, quantiles, 100 * num_spans)
    ).head()[0] or [0]
    return F.size(
        F.filter(
            F.lit(upper_bounds[:-1]).cast("array<bigint>"),
            lambda bound: bound < arrival_micros,
        )
    )


def split_by_arrival(
    df: DataFrame, arrival_col: str, batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Return one DataFrame per span from :func:`assign_arrival_span`, for small batch counts."""
    span = assign_arrival_span(df, arrival_col, batches)
    return [df.filter(span == span_index) for span_index in range(batches)]


def write_to_inbox(df: DataFrame, inbox_path: str) -> None:
    """Append rows as Parquet to ``inbox_path``, the input directory of a file stream."""
    df.write.mode("append").parquet(inbox_path)


def replay(
    feeds: Sequence[ReplayFeed], start_query: Callable[[], StreamingQuery]
) -> None:
    """Replay the feeds through a streaming job, resuming from its checkpoint after each span.

    Each feed is written once to a hidden staging directory, and its spans are then moved into
    the job's input directory one at a time.
    """
    with ExitStack() as stack:
        staged_feeds = []
        for feed in feeds:
            inbox_dir = Folder(feed.rows.sparkSession, feed.path)
            staging_dir = stack.enter_context(inbox_dir.staging()) / "spans"
            span = assign_arrival_span(feed.rows, feed.arrival, feed.spans)
            feed.rows.withColumn("span", span).write.partitionBy("span").parquet(
                staging_dir.path
            )
            staged_feeds.append((staging_dir, inbox_dir))
        for span_index in range(max(feed.spans for feed in feeds)):
            for staging_dir, inbox_dir in staged_feeds:
                if (span_dir := staging_dir / f"span={span_index}").exists():
                    span_dir.move_to(inbox_dir / f"span-{span_index}")
            start_query().awaitTermination()
