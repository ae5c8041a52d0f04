"""Data quality checks for incoming messages and the warehouse table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.payloads import decode_payload, json_key_types
from moodwire.functions.text import is_blank
from moodwire.functions.times import HOUR, period_start, seconds_between
from moodwire.operators.parsing import (
    POST_FIELDS,
    normalize_event_time,
    parse_json_fields,
)
from moodwire.operators.reports import with_event_date
from moodwire.operators.validation import parse_valid_posts
from moodwire.schemas import STORED_COLUMNS
from moodwire.workspace import truncate_lineage

_NULL_CHECK_COLUMNS = {
    "no_id": "id",
    "no_user": "user",
    "no_text": "text",
    "no_time": "timestamp",
}
_JSON_TYPES = {"STRING": "string", "DOUBLE": "number"}


def build_message_quality_report(
    messages: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count unparseable, incomplete and valid messages per transport and hour."""
    topic = _flag_message_errors(messages, "topic").withColumn("count", F.lit(1))
    # Deduplicate redeliveries after parsing, so that flags are shuffled instead of payloads.
    queue = _flag_message_errors(deliveries, "queue", "message_id")
    queue = queue.groupBy(*queue.columns).count().drop("message_id")
    readable = F.col("readable")
    return (
        topic.unionByName(queue)
        .groupBy("source", "hour_start")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("messages"),
            F.count_if(~readable).alias("unreadable"),
            *(
                F.count_if(readable & F.col(check)).alias(check)
                for check in _NULL_CHECK_COLUMNS
            ),
            F.count_if(~F.greatest(*_NULL_CHECK_COLUMNS)).alias("valid"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each observed field and JSON type, when it was seen and whether it fits the schema."""
    # Append a null sentinel to count payloads in the same pass, including empty objects.
    keys = F.concat(
        json_key_types(decode_payload(F.col("value"))), F.array(F.lit(None))
    )
    counts = truncate_lineage(
        parse_json_fields(messages, {})
        .filter("readable")
        .select("published_at", F.explode(keys).alias("key"))
        .groupBy("key.field", "key.json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )
    field = F.col("field")
    json_type = F.col("json_type")
    payload_count = counts.filter(field.isNull()).select("messages").scalar()
    schema_matches = (
        (field == name) & json_type.isin(_JSON_TYPES[data_type], "null")
        for name, data_type in POST_FIELDS.items()
    )
    return counts.filter(field.isNotNull()).select(
        field,
        json_type,
        "messages",
        (F.col("messages") / payload_count).alias("share"),
        "first_seen",
        "last_seen",
        F.greatest(*schema_matches).alias("in_schema"),
    )


def table_quality_checks(posts: DataFrame) -> DataFrame:
    """Count duplicates, blank fields and future timestamps not caught by constraints, per day."""
    checks = {
        "blank_text": is_blank("text"),
        "blank_user": is_blank("user"),
        "no_platform": is_blank("platform"),
        "future_dated": F.col("timestamp") > F.col("processed_at"),
    }
    # Compare texts by SHA-256 digest to avoid shuffling the full text.
    flagged = with_event_date(posts).withColumns(
        {**checks, "text": F.unhex(F.sha2("text", 256))}
    )
    distinct_rows = flagged.groupBy("event_date", *STORED_COLUMNS, *checks).count()
    record_count = F.sum("count")
    return distinct_rows.groupBy("event_date").agg(
        record_count.alias("total_records"),
        (record_count - F.count("*")).alias("repeated_rows"),
        (record_count - F.count_distinct("id")).alias("repeated_ids"),
        *(
            F.sum(F.col(check).cast("int") * F.col("count")).alias(check)
            for check in checks
        ),
    )


def reconcile_topic_and_table(messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Compare the message count of each id in the topic with its row count in the table.

    A message is ``due`` if it was published before the table's last batch. The ``status`` is
    ``complete``, ``surplus``, ``lost``, ``short`` or, if nothing due is missing, ``pending``.
    """
    cutoff = posts.agg(F.max("processed_at")).scalar()
    topic_counts = (
        parse_valid_posts(messages)
        .select("id", (F.col("published_at") < cutoff).alias("is_due"))
        .groupBy("id")
        .agg(F.count("*").alias("messages"), F.count_if("is_due").alias("due"))
    )
    table_counts = posts.groupBy("id").agg(F.count("*").alias("stored_rows"))
    stored_count = F.col("stored_rows")
    due_count = F.col("due")
    status = (
        F.when(stored_count > F.col("messages"), "surplus")
        .when(stored_count == F.col("messages"), "complete")
        .when((stored_count == 0) & (due_count > 0), "lost")
        .when(stored_count < due_count, "short")
        .otherwise("pending")
    )
    return (
        topic_counts.join(table_counts, "id", "left")
        .fillna({"stored_rows": 0})
        .withColumn("status", status)
    )


def compute_transport_overlap(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count new posts per hour on one or both transports, and which transport published first.

    This shows what decommissioning either transport would lose. Posts are matched by id, as the
    transports carry different fields, and grouped by the hour they were first published.
    ``mean_topic_lead_s`` is negative when the queue is ahead on average.
    """

    def get_publish_times(transport: DataFrame, time_col: str) -> DataFrame:
        return parse_valid_posts(transport).select(
            "id", F.col("published_at").alias(time_col)
        )

    first_seen = (
        get_publish_times(messages, "on_topic")
        .unionByName(
            get_publish_times(deliveries, "on_queue"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.min("on_topic").alias("on_topic"), F.min("on_queue").alias("on_queue"))
    )
    hour_start = period_start(F.least("on_topic", "on_queue"), HOUR).alias("hour_start")
    topic_lead = seconds_between("on_topic", "on_queue")
    return first_seen.groupBy(hour_start).agg(
        F.count_if(F.isnull("on_queue")).alias("topic_only"),
        F.count_if(F.isnull("on_topic")).alias("queue_only"),
        F.count(topic_lead).alias("on_both"),
        F.count_if(topic_lead > 0).alias("topic_first"),
        F.count_if(topic_lead < 0).alias("queue_first"),
        F.avg(topic_lead).alias("mean_topic_lead_s"),
    )


def _flag_message_errors(
    messages: DataFrame, source: str, *extra_columns: Column | str
) -> DataFrame:
    return normalize_event_time(messages).select(
        *extra_columns,
        F.lit(source).alias("source"),
        period_start("published_at", HOUR).alias("hour_start"),
        "readable",
        *(
            F.col(column).isNull().alias(check)
            for check, column in _NULL_CHECK_COLUMNS.items()
        ),
    )
