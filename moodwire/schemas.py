"""Message and table schemas, as Spark DDL strings."""

TOPIC_MESSAGE_SCHEMA = (
    "topic_partition BIGINT, topic_offset BIGINT, published_at TIMESTAMP, value BINARY"
)

QUEUE_DELIVERY_SCHEMA = "message_id BIGINT, published_at TIMESTAMP, value BINARY"

OFFSET_COMMIT_SCHEMA = "consumer_group STRING, topic_partition BIGINT, next_offset BIGINT, committed_at TIMESTAMP"

# Output of the scoring job that skips validation: raw payload fields, score and processing time.
SCORED_MESSAGE_SCHEMA = """
    id STRING, user STRING, text STRING, platform STRING, timestamp DOUBLE,
    sentiment_score DOUBLE NOT NULL, processed_at TIMESTAMP NOT NULL
"""

# Scored messages with their partition and offset, for jobs that are audited against the topic.
TRACED_MESSAGE_SCHEMA = (
    f"topic_partition BIGINT, topic_offset BIGINT, {SCORED_MESSAGE_SCHEMA}"
)

BASE_POST_SCHEMA = """
    id STRING NOT NULL, user STRING NOT NULL, text STRING NOT NULL, platform STRING,
    timestamp TIMESTAMP NOT NULL
"""

# Warehouse table schema.
STORED_POST_SCHEMA = f"{BASE_POST_SCHEMA}, sentiment_score DOUBLE NOT NULL, processed_at TIMESTAMP NOT NULL"

# Warehouse table schema when the source is a subscription.
DELIVERED_POST_SCHEMA = f"message_id BIGINT NOT NULL, {STORED_POST_SCHEMA}"

QUARANTINED_MESSAGE_SCHEMA = """
    source STRING NOT NULL, topic_partition BIGINT, topic_offset BIGINT, message_id BIGINT,
    published_at TIMESTAMP, reason STRING NOT NULL, missing_fields STRING NOT NULL, value BINARY
"""

LABELED_POST_SCHEMA = (
    "label_id BIGINT, text STRING, platform STRING, timestamp TIMESTAMP, label STRING"
)

LEXICON_TERM_SCHEMA = (
    "term STRING NOT NULL, kind STRING NOT NULL, weight DOUBLE NOT NULL"
)

LEXICON_LINE_SCHEMA = "line_no BIGINT, line STRING"

# Messages that match on all of these columns are duplicates; an edit counts as a distinct post.
POST_COLUMNS = ("id", "user", "text", "platform", "timestamp")

STORED_COLUMNS = (*POST_COLUMNS, "sentiment_score", "processed_at")

REQUIRED_COLUMNS = ("id", "user", "text", "timestamp")

PARTITION_OFFSET_COLUMNS = ("topic_partition", "topic_offset")
