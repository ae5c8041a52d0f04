"""Queries that run a streaming ingestion job until its input is drained, and return its output.

The reference SQL omits columns that depend on the run's wall-clock time.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.parsing import parse_scored_posts
from moodwire.operators.reports import summarize
from moodwire.plans import sql
from moodwire.plans.run import RunContext
from moodwire.schemas import (
    DELIVERED_POST_SCHEMA,
    PARTITION_OFFSET_COLUMNS,
    BASE_POST_SCHEMA,
    SCORED_MESSAGE_SCHEMA,
    STORED_COLUMNS,
    STORED_POST_SCHEMA,
    TRACED_MESSAGE_SCHEMA,
)
from moodwire.sources.replay import ReplayFeed, replay
from moodwire.sources.tables import Connector
from moodwire.sources.transports import FolderTopic, Subscription, open_transport
from moodwire.streaming import ingest, scoring
from moodwire.streaming.load_run import run_load_test


def stream_score_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: parse, score and timestamp each topic message, and append it to a table."""
    ctx = RunContext(spark, data_dir)
    topic = ctx.data.topic("raw_messages")
    table = ctx.table("results", SCORED_MESSAGE_SCHEMA)
    scoring.score_to_table(topic, ctx.scorer, table, ctx.drain()).awaitTermination()
    return table.read()


STREAM_SCORE_TO_TABLE_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}, {sql.MESSAGE_SCORES_SQL}
    SELECT id, "user", text, platform, time_number AS "timestamp", score AS sentiment_score
    FROM parsed {sql.JOIN_SCORES_SQL}
"""


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job via a Spark connector, with a file sink simulating an external warehouse."""
    ctx = RunContext(spark, data_dir)
    topic = ctx.data.topic("raw_messages")
    output_path = ctx.path("results")
    sink = Connector("parquet", {"path": output_path})
    scoring.score_to_table(
        topic, ctx.scorer, sink, ctx.drain(), traced=True
    ).awaitTermination()
    return spark.read.schema(TRACED_MESSAGE_SCHEMA).parquet(output_path)


APPEND_TABLE_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}, {sql.MESSAGE_SCORES_SQL}
    SELECT topic_partition, topic_offset, id, "user", text, platform, time_number AS "timestamp",
           score AS sentiment_score
    FROM parsed {sql.JOIN_SCORES_SQL}
"""


def stream_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty warehouse table, quarantining invalid messages."""
    ctx = RunContext(spark, data_dir)
    topic = ctx.data.topic("raw_messages")
    table = ctx.warehouse()
    query = ingest.ingest_validated(
        topic, ctx.scorer, table, ctx.quarantine(), ctx.drain()
    )
    query.awaitTermination()
    return table.read()


STREAM_INGEST_VALIDATED_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}, {sql.MESSAGE_SCORES_SQL}
    SELECT {sql.POST_SQL}, score AS sentiment_score, {sql.EVENT_DATE_SQL} AS event_date
    FROM valid {sql.JOIN_SCORES_SQL}
"""


def ingest_to_external_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest through a connector in two incremental runs, then a third with no new messages."""
    ctx = RunContext(spark, data_dir)
    feed = ReplayFeed(
        ctx.path("topic"),
        ctx.data.spread_table("raw_messages"),
        "published_at",
        spans=2,
    )
    sink, quarantine = (
        Connector("parquet", {"path": ctx.path(n)}) for n in ("posts", "rejects")
    )
    topic = FolderTopic(spark, feed.path)
    start_query = partial(
        ingest.ingest_to_connector, topic, ctx.scorer, sink, quarantine, ctx.drain()
    )
    replay([feed], start_query)
    start_query().awaitTermination()
    return spark.read.schema(STORED_POST_SCHEMA).parquet(ctx.path("posts"))


INGEST_TO_EXTERNAL_WAREHOUSE_SQL = (
    f"SELECT * EXCLUDE (event_date) FROM ({STREAM_INGEST_VALIDATED_SQL})"
)


def synthetic_load_run(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Load-test ingestion with one synthetic post per event, and report counts and performance."""
    ctx = RunContext(spark, data_dir)
    seq_df = ctx.data.table("events").withColumnRenamed("event_id", "seq")
    return run_load_test(seq_df, seed, ctx.scorer, ctx.path("load"))


def topic_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: ingest the topic, then count positive and negative posts per day."""
    return summarize(stream_ingest_validated(spark, data_dir), ["event_date"])


TOPIC_TO_DAILY_SUMMARY_SQL = f"""
    SELECT event_date, {sql.SIGN_COUNTS_SQL}, avg(sentiment_score) AS mean_score
    FROM ({STREAM_INGEST_VALIDATED_SQL}) GROUP BY ALL
"""


def queue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the subscription into an empty warehouse table, deduplicating redeliveries."""
    ctx = RunContext(spark, data_dir)
    table = ctx.warehouse(DELIVERED_POST_SCHEMA)
    settings = ctx.drain(ctx.state_partitions("queue_deliveries"))
    source = open_transport(spark, f"queue:{ctx.data.location('queue_deliveries')}")
    query = ingest.ingest_validated(
        source, ctx.scorer, table, ctx.quarantine(), settings
    )
    query.awaitTermination()
    return table.read().drop("event_date")


QUEUE_INGEST_SQL = f"""
    WITH {sql.PARSED_QUEUE_SQL}, {sql.MESSAGE_SCORES_SQL}
    SELECT message_id, {sql.POST_SQL}, score AS sentiment_score FROM valid {sql.JOIN_SCORES_SQL}
"""


def stream_score_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid post with its score to an output topic, and return the parsed output."""
    ctx = RunContext(spark, data_dir)
    source = ctx.data.topic("raw_messages")
    sink = FolderTopic(spark, ctx.path("scored"))
    scoring.score_to_topic(source, ctx.scorer, sink, ctx.drain()).awaitTermination()
    return parse_scored_posts(sink.read()).select(*STORED_COLUMNS)


# Topic timestamps have millisecond precision, and times before 1970 are parsed as null.
STREAM_SCORE_TO_TOPIC_SQL = f"""
    SELECT * EXCLUDE (event_date) REPLACE (
        if(year(event_date) >= 1970, date_trunc('millisecond', "timestamp"), NULL) AS "timestamp")
    FROM ({STREAM_INGEST_VALIDATED_SQL})
"""


def stream_deduplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in several batches, deduplicating producer retries and keeping edits."""
    ctx = RunContext(spark, data_dir)
    feed = ctx.feed("raw_messages", "published_at")
    topic = FolderTopic(spark, feed.path)
    table = ctx.table("posts", BASE_POST_SCHEMA)
    settings = ctx.drain(ctx.state_partitions("raw_messages"))
    replay([feed], lambda: ingest.deduplicate_posts(topic, table, settings))
    return table.read()


STREAM_DEDUPLICATE_POSTS_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL} SELECT DISTINCT {sql.POST_SQL} FROM valid
"""


def upsert_from_both_transports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and subscription in batches, upserting the latest version of each post."""
    ctx = RunContext(spark, data_dir)
    topic, queue = (
        ctx.feed(name, "published_at") for name in ("raw_messages", "queue_deliveries")
    )
    sources = [FolderTopic(spark, topic.path), Subscription(spark, queue.path)]
    table = ingest.open_current_posts_table(spark, ctx.path("posts"))
    quarantine = ctx.quarantine()
    replay(
        [topic, queue],
        lambda: ingest.upsert_current_posts(
            sources, ctx.scorer, table, quarantine, ctx.drain()
        ),
    )
    return table.read().drop(*PARTITION_OFFSET_COLUMNS, "message_id")


UPSERT_FROM_BOTH_TRANSPORTS_SQL = f"""
    WITH {sql.PARSED_TRANSPORTS_SQL}, {sql.MESSAGE_SCORES_SQL}
    SELECT {sql.POST_SQL}, score AS sentiment_score, source, published_at
    FROM valid {sql.JOIN_SCORES_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY published_at DESC, source = 'topic' DESC, topic_partition DESC, topic_offset DESC,
                 message_id DESC) = 1
"""
