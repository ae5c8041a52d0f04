"""Streaming jobs that read input messages, score them and write them to a table or topic."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.offsets import STARTING_OFFSET_SCHEMA, starting_offsets
from moodwire.operators.parsing import (
    encode_scored_posts,
    parse_posts,
    stamp_processed_at,
)
from moodwire.operators.scoring import Scorer
from moodwire.operators.validation import parse_valid_posts
from moodwire.schemas import (
    PARTITION_OFFSET_COLUMNS,
    POST_COLUMNS,
    STORED_COLUMNS,
    TRACED_MESSAGE_SCHEMA,
)
from moodwire.sources.tables import Appendable, Sink, Table
from moodwire.sources.transports import MessageSource, Topic
from moodwire.streaming.runner import StreamSettings, append_stream, follow

TAKEOVER_MESSAGE_SCHEMA = f"{TRACED_MESSAGE_SCHEMA}, resumed BOOLEAN NOT NULL"


def score_to_table(
    source: MessageSource,
    scorer: Scorer,
    table: Sink,
    settings: StreamSettings,
    traced: bool = False,
) -> StreamingQuery:
    """Run the main job: parse, score, timestamp and append every message, valid or not.

    If ``traced`` is true, also include each message's partition and offset.
    """
    columns = [*(PARTITION_OFFSET_COLUMNS if traced else ()), *STORED_COLUMNS]
    posts = _parse_and_stamp_posts(follow(source, settings))
    return append_stream(posts, table, settings, lambda df: scorer(df).select(*columns))


def score_to_topic(
    source: MessageSource, scorer: Scorer, topic: Appendable, settings: StreamSettings
) -> StreamingQuery:
    """Score and timestamp every valid post, and publish it to the topic for live consumers."""
    posts = stamp_processed_at(
        parse_valid_posts(follow(source, settings)).select(*POST_COLUMNS)
    )
    return append_stream(
        posts, topic, settings, lambda df: encode_scored_posts(scorer(df))
    )


def take_over(
    topic: Topic,
    commits: DataFrame,
    consumer_group: str,
    as_of: datetime,
    scorer: Scorer,
    table: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Run the main job from the offsets a stopped ``consumer_group`` had committed by ``as_of``.

    The ``resumed`` column indicates whether a row's partition resumed from a committed offset.
    The starting offsets, one per partition, are computed once and stored with the checkpoint.
    """
    offsets_table = Table(
        topic.spark, f"{settings.checkpoint}/starting_offsets", STARTING_OFFSET_SCHEMA
    )
    if not offsets_table.load_count():
        offsets_table.append(
            starting_offsets(commits, topic.read(), consumer_group, as_of)
        )
    offsets = offsets_table.read().collect()
    settings = replace(
        settings, start={partition: offset for partition, offset, _ in offsets}
    )
    resumed = F.col("topic_partition").isin(
        [partition for partition, _, is_resumed in offsets if is_resumed]
    )
    posts = _parse_and_stamp_posts(follow(topic, settings)).withColumn(
        "resumed", resumed
    )
    return append_stream(posts, table, settings, scorer)


def _parse_and_stamp_posts(messages: DataFrame) -> DataFrame:
    return stamp_processed_at(
        parse_posts(messages).select(*PARTITION_OFFSET_COLUMNS, *POST_COLUMNS)
    )
