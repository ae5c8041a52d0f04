"""Queries that read, validate, write and audit messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions import payloads
from moodwire.operators import parsing, quality, validation
from moodwire.plans import sql
from moodwire.plans.run import RunContext
from moodwire.schemas import (
    PARTITION_OFFSET_COLUMNS,
    POST_COLUMNS,
    TOPIC_MESSAGE_SCHEMA,
)
from moodwire.sources import generator
from moodwire.sources.datasets import Dataset
from moodwire.sources.tables import Connector
from moodwire.sources.transports import FolderTopic
from moodwire.streaming.runner import append_stream, follow


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topic to an archive with Spark's built-in file sink, and read it back."""
    ctx = RunContext(spark, data_dir)
    archive_path = ctx.path("archive")
    settings = ctx.drain()
    messages = follow(ctx.data.topic("raw_messages"), settings).drop(
        "source", "message_id"
    )
    append_stream(
        messages, Connector("parquet", {"path": archive_path}), settings
    ).awaitTermination()
    return spark.read.schema(TOPIC_MESSAGE_SCHEMA).parquet(archive_path)


READ_MESSAGES_SQL = """
    SELECT topic_partition, topic_offset, make_timestamp(epoch_us(published_at)) AS published_at,
           value
    FROM raw_messages
"""


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic payload as text, for inspecting raw producer output."""
    payload = payloads.decode_payload(F.col("value")).alias("payload")
    return (
        Dataset(spark, data_dir)
        .table("raw_messages")
        .select(*PARTITION_OFFSET_COLUMNS, payload)
    )


DECODE_PAYLOAD_SQL = f"""
    SELECT topic_partition, topic_offset, {sql.PAYLOAD_SQL} AS payload FROM raw_messages
"""


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON payload of each queue delivery using the producers' schema."""
    fields = dict.fromkeys(("id", "text", "created_at", "user", "lang"), "STRING")
    deliveries = Dataset(spark, data_dir).table("queue_deliveries")
    return parsing.parse_json_fields(deliveries, fields).select(
        "message_id", "readable", *fields
    )


PARSE_JSON_SQL = f"""
    WITH messages AS (SELECT * FROM queue_deliveries), {sql.PARSED_MESSAGES_SQL}
    SELECT message_id, readable, id, text, created_at, "user", lang FROM parsed
"""


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five post fields from each topic message; all are null if it is malformed."""
    messages = Dataset(spark, data_dir).table("raw_messages")
    return parsing.parse_posts(messages).select(
        *PARTITION_OFFSET_COLUMNS, *POST_COLUMNS
    )


PARSE_POSTS_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}
    SELECT topic_partition, topic_offset, id, "user", text, platform, time_number AS "timestamp"
    FROM parsed
"""


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic message's normalized event time and its source field."""
    posts = parsing.normalize_event_time(Dataset(spark, data_dir).table("raw_messages"))
    return posts.select(*PARTITION_OFFSET_COLUMNS, "id", "timestamp", "time_source")


NORMALIZE_EVENT_TIME_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}
    SELECT topic_partition, topic_offset, id, "timestamp",
           CASE WHEN epoch_time IS NOT NULL THEN 'epoch'
                WHEN created_time IS NOT NULL THEN 'created_at' ELSE 'none' END AS time_source
    FROM parsed
"""


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required fields missing from each topic message; empty for valid messages."""
    checked_df = validation.check_messages(
        Dataset(spark, data_dir).table("raw_messages")
    )
    return checked_df.select(*PARTITION_OFFSET_COLUMNS, "id", "missing_fields")


CHECK_REQUIRED_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL} SELECT topic_partition, topic_offset, id, missing_fields FROM parsed
"""


def quarantine_invalid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that fail validation to the quarantine table, and read them back."""
    ctx = RunContext(spark, data_dir)
    quarantine = ctx.quarantine()
    checked_df = validation.check_messages(ctx.data.topic("raw_messages").read())
    quarantine.append(validation.filter_rejected(checked_df))
    return quarantine.read().drop("source", "message_id")


QUARANTINE_INVALID_POSTS_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}
    SELECT topic_partition, topic_offset, published_at,
           if(readable, 'incomplete', 'unreadable') AS reason, missing_fields, value
    FROM parsed WHERE missing_fields <> ''
"""


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored posts to an input topic, and return each payload and its parsed fields."""
    ctx = RunContext(spark, data_dir)
    topic = FolderTopic(spark, ctx.path("topic"))
    topic.append(parsing.encode_posts(ctx.data.table("stored_posts")))
    fields = dict.fromkeys(("id", "timestamp", "user", "text", "platform"), "STRING")
    payload = payloads.decode_payload(F.col("value")).alias("value")
    return parsing.parse_json_fields(topic.read(), fields).select(*fields, payload)


# Omits `value` because JSON serialization can differ between writers.
PUBLISH_POSTS_SQL = """
    SELECT id, floor(epoch_us("timestamp") / 1000)::BIGINT::VARCHAR AS "timestamp", "user", text,
           platform
    FROM stored_posts
"""


def generate_posts(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Generate one synthetic post per distinct event id, using the id as its sequence number."""
    seq_df = (
        Dataset(spark, data_dir).table("events").select(F.col("event_id").alias("seq"))
    )
    # Repartition explicitly: the input is so small that Spark would generate all posts in one task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return generator.generate_posts(seq_df.distinct().repartition(num_partitions), seed)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable and incomplete messages per transport and hour."""
    data = Dataset(spark, data_dir)
    messages = data.spread_table("raw_messages")
    deliveries = data.table("queue_deliveries")
    return quality.build_message_quality_report(messages, deliveries)


MESSAGE_QUALITY_REPORT_SQL = f"""
    WITH {sql.PARSED_TRANSPORTS_SQL},
    once AS (SELECT *, count(*) AS copies FROM parsed GROUP BY ALL)
    SELECT source, date_trunc('hour', published_at) AS hour_start,
           sum(copies)::BIGINT AS deliveries, count(*) AS messages,
           count(*) FILTER (NOT readable) AS unreadable,
           count(*) FILTER (readable AND id IS NULL) AS no_id,
           count(*) FILTER (readable AND "user" IS NULL) AS no_user,
           count(*) FILTER (readable AND text IS NULL) AS no_text,
           count(*) FILTER (readable AND "timestamp" IS NULL) AS no_time,
           count(*) FILTER (missing_fields = '') AS valid
    FROM once GROUP BY ALL
"""


def transport_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per hour seen on the topic, the subscription or both, and on which one first."""
    data = Dataset(spark, data_dir)
    messages = data.spread_table("raw_messages")
    deliveries = data.table("queue_deliveries")
    return quality.compute_transport_overlap(messages, deliveries)


TRANSPORT_OVERLAP_SQL = f"""
    WITH {sql.PARSED_TRANSPORTS_SQL},
    firsts AS (
        SELECT date_trunc('hour', min(published_at)) AS hour_start,
               epoch_us(min(published_at) FILTER (source = 'topic')) AS topic,
               epoch_us(min(published_at) FILTER (source = 'queue')) AS queue
        FROM valid GROUP BY id)
    SELECT hour_start, count(*) - count(queue) AS topic_only, count(*) - count(topic) AS queue_only,
           count(queue - topic) AS on_both, count(*) FILTER (topic < queue) AS topic_first,
           count(*) FILTER (queue < topic) AS queue_first,
           avg(queue - topic) / 1e6 AS mean_topic_lead_s
    FROM firsts GROUP BY ALL
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in topic payloads, with first-seen and last-seen times."""
    return quality.detect_schema_drift(
        Dataset(spark, data_dir).spread_table("raw_messages")
    )


MESSAGE_SCHEMA_DRIFT_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL},
    last_keys AS (
        SELECT topic_partition, topic_offset, published_at, entry.key AS field,
               arg_max(entry.type, entry.id) AS kind
        FROM parsed, json_each(object) AS entry GROUP BY ALL),
    typed AS (
        SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                       WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                       ELSE lower(kind) END AS json_type
        FROM last_keys)
    SELECT field, json_type, count(*) AS messages,
           count(*) / (SELECT count(object) FROM parsed) AS share,
           min(published_at) AS first_seen, max(published_at) AS last_seen,
           field IN ('id', 'user', 'text', 'platform') AND json_type IN ('string', 'null')
               OR field = 'timestamp' AND json_type IN ('number', 'null') AS in_schema
    FROM typed GROUP BY field, json_type
"""
