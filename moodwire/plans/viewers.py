"""Queries that decode and format scored posts for viewers and downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions import labels, text
from moodwire.operators import feed
from moodwire.operators.parsing import parse_scored_posts
from moodwire.plans import sql
from moodwire.plans.run import RunContext
from moodwire.schemas import PARTITION_OFFSET_COLUMNS
from moodwire.sources.datasets import Dataset, stored_posts
from moodwire.streaming import viewers
from moodwire.streaming.runner import append_stream


def read_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the scored topic and decode each message into a typed post."""
    ctx = RunContext(spark, data_dir)
    table = ctx.table("decoded", viewers.DECODED_POST_SCHEMA)
    settings = ctx.drain()
    posts = viewers.read_scored_stream(ctx.data.topic("scored_messages"), settings)
    append_stream(posts, table, settings).awaitTermination()
    return table.read()


READ_SCORED_POSTS_SQL = f"WITH {sql.DECODED_SCORED_TOPIC_SQL} SELECT * FROM decoded"


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, text and score of each parseable scored message, with defaults for nulls."""
    posts = parse_scored_posts(
        Dataset(spark, data_dir).table("scored_messages")
    ).filter("readable")
    return feed.fill_defaults(posts).select(
        *PARTITION_OFFSET_COLUMNS, "user", "text", "sentiment_score"
    )


FILL_DEFAULTS_SQL = f"WITH {sql.DECODED_SCORED_TOPIC_SQL} SELECT * FROM viewed"


def text_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored post's 50-character preview for list views, and its full text length."""
    preview = text.text_preview("text").alias("preview")
    length = F.length("text").alias("length")
    return stored_posts(spark, data_dir).select("id", preview, length)


TEXT_PREVIEW_SQL = f"""
    SELECT id, {sql.PREVIEW_SQL} AS preview, length(text)::INTEGER AS length FROM stored_posts
"""


def feed_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every stored post as a feed line, for browsing history in the viewer."""
    line = labels.format_feed_line("sentiment_score", "user", "text").alias("line")
    return stored_posts(spark, data_dir).select("id", "processed_at", line)


_LINE_SQL = f"""
    CASE label WHEN 'positive' THEN '🟢 POSITIVO' WHEN 'negative' THEN '🔴 NEGATIVO'
               ELSE '⚪ NEUTRO  ' END
        || ' | Score: ' || printf('%7.4f', sentiment_score)
        || ' | User: ' || "user" || repeat(' ', 15 - length("user"))
        || ' | ' || {sql.PREVIEW_SQL}
"""

FEED_LINE_SQL = f"""
    WITH {sql.STORED_POSTS_SQL} SELECT id, processed_at, {_LINE_SQL} AS line FROM posts
"""


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the scored topic and write a formatted feed line for each message."""
    ctx = RunContext(spark, data_dir)
    table = ctx.table("feed", viewers.FEED_ENTRY_SCHEMA)
    viewers.live_feed(
        ctx.data.topic("scored_messages"), table, ctx.drain()
    ).awaitTermination()
    return table.read()


LIVE_FEED_SQL = f"""
    WITH {sql.DECODED_SCORED_TOPIC_SQL}
    SELECT topic_partition, topic_offset, "user", sentiment_score, {sql.LABEL_SQL} AS label,
           {sql.PREVIEW_SQL} AS preview, {_LINE_SQL} AS line
    FROM viewed
"""


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the scored topic and return the latest dashboard snapshot."""
    ctx = RunContext(spark, data_dir)
    table = ctx.table("dashboard", viewers.DASHBOARD_SCHEMA)
    viewers.live_dashboard(
        ctx.data.topic("scored_messages"), table, ctx.drain()
    ).awaitTermination()
    return table.read()


LIVE_DASHBOARD_SQL = f"""
    WITH {sql.DECODED_SCORED_TOPIC_SQL}
    SELECT {sql.LABEL_SQL} AS label, count(*) AS posts, sum(sentiment_score) AS score_sum,
           count(*) / (SELECT count(*) FROM viewed) AS share,
           (SELECT count(*) FROM viewed) AS total_posts,
           (SELECT avg(sentiment_score) FROM viewed) AS mean_score
    FROM viewed GROUP BY 1
"""
