"""Topic offset analysis: gaps, consumer lag and starting offsets.

A skewed partition may carry a third of the traffic, so no topic partition is sorted as a whole.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.times import MINUTE, period_number, seconds_between
from moodwire.operators.joins import join_lookup
from moodwire.operators.ordered import greatest, with_preceding_aggregates

OFFSETS_PER_BLOCK = 16_384

STARTING_OFFSET_SCHEMA = "topic_partition BIGINT, start_offset BIGINT, resumed BOOLEAN"

_PARTITION_KEYS = ["topic_partition"]


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    offset = F.col("topic_offset")
    previous = F.col("previous")
    message_offsets = messages.select(
        *_PARTITION_KEYS,
        offset,
        "published_at",
        F.floor(offset / OFFSETS_PER_BLOCK).alias("block"),
    )
    with_previous = with_preceding_aggregates(
        message_offsets,
        _PARTITION_KEYS,
        "block",
        [offset],
        previous=greatest(F.struct(offset, "published_at")),
    )
    gap_size = offset - previous["topic_offset"] - 1
    return with_previous.filter(gap_size > 0).select(
        *_PARTITION_KEYS,
        (previous["topic_offset"] + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        gap_size.alias("missing"),
        previous["published_at"].alias("published_before"),
        F.col("published_at").alias("published_after"),
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer group's lag at every commit, in offsets and in seconds."""
    commit_keys = ["consumer_group", *_PARTITION_KEYS, "committed_at"]
    committed_offsets = commits.groupBy(*commit_keys).agg(
        F.max("next_offset").alias("next_offset")
    )
    enriched_commits = join_lookup(
        _with_end_offset(committed_offsets, messages),
        _get_first_unread_times(commits, messages),
        [*_PARTITION_KEYS, "next_offset"],
        "left",
    )
    lag = F.greatest(F.col("end_offset") - F.col("next_offset"), F.lit(0))
    age = F.greatest(seconds_between("unread_since", "committed_at"), F.lit(0.0))
    return enriched_commits.select(
        *commit_keys,
        "next_offset",
        "end_offset",
        lag.alias("offset_lag"),
        F.when(lag > 0, age).alias("oldest_age_s"),
    )


def starting_offsets(
    commits: DataFrame, messages: DataFrame, group_id: str, as_of: datetime
) -> DataFrame:
    """Return each partition's start offset for a consumer taking over ``group_id`` at ``as_of``.

    Consumption is ``resumed`` from the group's latest commit, even if that commit was a rewind.
    Without a commit, it starts after the messages published before ``as_of``.
    """
    latest_offset = F.max_by("next_offset", F.struct("committed_at", "next_offset"))
    committed_offsets = (
        commits.filter(
            (F.col("consumer_group") == group_id) & (F.col("committed_at") < as_of)
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(latest_offset.alias("committed"))
    )
    end_offset = F.max(F.when(F.col("published_at") < as_of, F.col("topic_offset"))) + 1
    end_offsets = messages.groupBy(*_PARTITION_KEYS).agg(
        F.coalesce(end_offset, F.min("topic_offset")).alias("end")
    )
    return end_offsets.join(committed_offsets, _PARTITION_KEYS, "full").select(
        *_PARTITION_KEYS,
        F.coalesce("committed", "end").alias("start_offset"),
        F.col("committed").isNotNull().alias("resumed"),
    )


def _with_end_offset(committed_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """As-of join commits to the partition's end offset, using a running max over their union."""
    published_offsets = messages.groupBy(
        *_PARTITION_KEYS, F.col("published_at").alias("committed_at")
    ).agg((F.max("topic_offset") + 1).alias("reached"))
    timeline = committed_offsets.unionByName(
        published_offsets, allowMissingColumns=True
    ).withColumn("minute", period_number("committed_at", MINUTE))
    is_commit = F.col("consumer_group").isNotNull()
    order = ["committed_at", is_commit]
    end_offsets = with_preceding_aggregates(
        timeline, _PARTITION_KEYS, "minute", order, end_offset=greatest("reached")
    )
    return end_offsets.filter(is_commit).drop("minute", "reached")


def _get_first_unread_times(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the publish time of the first message at or after each committed offset."""
    committed_offsets = commits.select(*_PARTITION_KEYS, "next_offset").distinct()
    offset = F.col("topic_offset").alias("next_offset")
    message_offsets = messages.select(*_PARTITION_KEYS, offset, "published_at")
    # In descending offset order, the nearest message preceding a commit is its first unread one.
    negated_offset = -F.col("next_offset")
    all_offsets = committed_offsets.unionByName(
        message_offsets, allowMissingColumns=True
    ).withColumn("block", F.floor(negated_offset / OFFSETS_PER_BLOCK))
    is_commit = F.col("published_at").isNull()
    message = F.when(~is_commit, F.struct(negated_offset, "published_at"))
    with_nearest = with_preceding_aggregates(
        all_offsets,
        _PARTITION_KEYS,
        "block",
        [negated_offset, is_commit],
        nearest=greatest(message),
    )
    unread_since = F.col("nearest.published_at").alias("unread_since")
    return with_nearest.filter(is_commit).select(
        *_PARTITION_KEYS, "next_offset", unread_since
    )
