"""Streaming ingestion jobs that validate and deduplicate posts for the warehouse table.

Rejected messages are written to a quarantine table with their raw payloads.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.payloads import post_digest
from moodwire.functions.times import utc_date
from moodwire.operators.joins import join_lookup
from moodwire.operators.maintenance import find_missing_records
from moodwire.operators.parsing import stamp_processed_at
from moodwire.operators.scoring import Scorer
from moodwire.operators.validation import (
    filter_accepted,
    check_messages,
    filter_rejected,
    parse_valid_posts,
)
from moodwire.schemas import (
    PARTITION_OFFSET_COLUMNS,
    BASE_POST_SCHEMA,
    POST_COLUMNS,
    QUARANTINED_MESSAGE_SCHEMA,
    STORED_POST_SCHEMA,
)
from moodwire.sources.tables import (
    Appendable,
    Connector,
    DayTable,
    MergeTable,
    Sink,
    Table,
    enforce_schema,
)
from moodwire.sources.transports import MessageSource
from moodwire.streaming.runner import (
    Transform,
    StreamGroup,
    StreamSettings,
    append_stream,
    follow,
    for_each_batch,
)
from moodwire.workspace import cached

CURRENT_POST_SCHEMA = f"""
    {BASE_POST_SCHEMA}, sentiment_score DOUBLE NOT NULL, source STRING NOT NULL,
    published_at TIMESTAMP NOT NULL, topic_partition BIGINT, topic_offset BIGINT, message_id BIGINT
"""

_LOW_STATE_PARTITION_THRESHOLD = 3

_MESSAGE_KEY = ("source", *PARTITION_OFFSET_COLUMNS, "message_id")
# "topic" sorts after "queue", so topic messages win ties on published_at.
_RECENCY_ORDER = ("published_at", *_MESSAGE_KEY)


def ingest_validated(
    source: MessageSource,
    scorer: Scorer,
    table: Appendable,
    quarantine: Appendable,
    settings: StreamSettings,
    check: Transform = check_messages,
) -> StreamingQuery:
    """Append all valid posts, including late arrivals. Redelivered messages are deduplicated.

    ``check`` decodes and validates the payloads; the default parses JSON.
    """

    def write_batch(posts: DataFrame, rejects: DataFrame, load: str) -> None:
        quarantine.append(rejects, load)
        table.append(scorer(posts), load)

    return _for_each_validated_batch(
        check(_drop_redeliveries(source, settings)), write_batch, settings
    )


def ingest_to_connector(
    source: MessageSource,
    scorer: Scorer,
    target: Connector,
    quarantine: Connector,
    settings: StreamSettings,
    check: Transform = check_messages,
) -> StreamGroup:
    """Ingest posts like :func:`ingest_validated`, but into an external warehouse or object store.

    The target receives exactly the warehouse table's seven columns. The target and quarantine use
    separate streams, so each keeps its connector's delivery guarantee when batches are retried.
    File sinks are exactly-once, using a metadata log instead of folder renames.
    """
    validated = check(_drop_redeliveries(source, settings))
    posts = enforce_schema(
        scorer(stamp_processed_at(filter_accepted(validated))), STORED_POST_SCHEMA
    )
    rejects = enforce_schema(filter_rejected(validated), QUARANTINED_MESSAGE_SCHEMA)
    return StreamGroup(
        {"posts": (posts, target), "rejects": (rejects, quarantine)}, settings
    )


def replay_missing(
    source: MessageSource,
    scorer: Scorer,
    table: DayTable,
    quarantine: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    """Recover from a lost checkpoint by replaying the topic and appending only missing records.

    The tables serve as the deduplication state. Each batch is compared only with stored posts that
    match on ``id`` and ``timestamp``, and with quarantined messages in its time and offset range.
    """

    def write_batch(posts: DataFrame, rejects: DataFrame, load: str) -> None:
        quarantined = quarantine.read().filter(_build_message_range_filter(rejects))
        quarantine.append(
            find_missing_records(rejects, quarantined, F.struct(*_MESSAGE_KEY)), load
        )
        days = posts.select(utc_date("timestamp").alias("event_date")).distinct()
        existing = table.read_days(row.event_date for row in days.collect())
        join_key = F.xxhash64("id", "timestamp").alias("identity")
        batch_keys = posts.select(join_key).distinct()
        existing = join_lookup(
            existing.select(*POST_COLUMNS, join_key), batch_keys, ["identity"]
        )
        missing = find_missing_records(
            posts.select(*POST_COLUMNS, "processed_at"), existing, post_digest()
        )
        table.append(scorer(missing), load, dated_like=posts)

    settings = replace(settings, start="earliest")
    return _for_each_validated_batch(
        check_messages(follow(source, settings)), write_batch, settings
    )


def open_current_posts_table(spark: SparkSession, path: str) -> MergeTable:
    """Open a table that keeps the most recently published row for each post ID."""
    return MergeTable.of_latest(
        spark, path, CURRENT_POST_SCHEMA, ["id"], _RECENCY_ORDER
    )


def upsert_current_posts(
    sources: Sequence[MessageSource],
    scorer: Scorer,
    table: MergeTable,
    quarantine: Appendable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert posts from multiple transports into a table from :func:`open_current_posts_table`.

    An older message never overwrites a newer one, so arrival order does not matter.
    """

    def write_batch(posts: DataFrame, rejects: DataFrame, load: str) -> None:
        quarantine.append(rejects, load)
        table.upsert(scorer(posts), load)

    streams = [
        follow(source, settings, f"input-{index}")
        for index, source in enumerate(sources)
    ]
    messages = reduce(DataFrame.unionByName, streams)
    return _for_each_validated_batch(check_messages(messages), write_batch, settings)


def deduplicate_posts(
    source: MessageSource, sink: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Append the first occurrence of each post, dropping retries but keeping edits.

    The state store holds a SHA-256 digest of each post instead of its text.
    """
    digest = post_digest().alias("digest")
    posts = parse_valid_posts(follow(source, settings)).select(*POST_COLUMNS, digest)
    return append_stream(
        deduplicate_stream(posts, "digest", settings).drop("digest"), sink, settings
    )


def deduplicate_stream(
    rows: DataFrame, key: str, settings: StreamSettings
) -> DataFrame:
    """Keep the first row per key in a stream, however far apart the duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state. To limit skew from hot keys,
    each Arrow batch is first deduplicated locally. With only a few state partitions this step is
    skipped, because the possible skew is too small to justify its cost.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    if (
        settings.state_partitions is None
        or settings.state_partitions > _LOW_STATE_PARTITION_THRESHOLD
    ):
        rows = rows.mapInArrow(deduplicate_batches, rows.schema)
    return rows.dropDuplicates([key])


def _drop_redeliveries(source: MessageSource, settings: StreamSettings) -> DataFrame:
    messages = follow(source, settings)
    return (
        deduplicate_stream(messages, "message_id", settings)
        if source.redelivers
        else messages
    )


def _build_message_range_filter(messages: DataFrame) -> Column:
    """Build a pushdown predicate covering the messages' publish time and offset ranges."""
    published_micros = F.unix_micros("published_at")
    offset = F.col("topic_offset")
    bounds = messages.agg(
        F.min(published_micros), F.max(published_micros), F.min(offset), F.max(offset)
    ).head()
    min_time, max_time = (
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds[:2]
    )
    in_time_range = F.col("published_at").between(min_time, max_time) | F.isnull(
        "published_at"
    )
    return in_time_range & (offset.between(*bounds[2:]) | offset.isNull())


def _for_each_validated_batch(
    validated: DataFrame,
    write_batch: Callable[[DataFrame, DataFrame, str], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``write_batch(posts, rejects, load)`` for each batch, reading and parsing it once."""
    rejected_payload = F.when(F.col("missing_fields") != "", F.col("value"))
    timestamped = stamp_processed_at(validated).withColumn("value", rejected_payload)

    def process_batch(batch: DataFrame, load: str) -> None:
        with cached(batch):
            write_batch(filter_accepted(batch), filter_rejected(batch), load)

    return for_each_batch(timestamped, process_batch, settings)
