"""Author-level queries."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.models import segments
from moodwire.operators import authors
from moodwire.plans import sql
from moodwire.plans.run import PER_ROW_STATE_PARTITION_BYTES, RunContext
from moodwire.sources.datasets import stored_posts
from moodwire.streaming import authors as followers


def user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity and sentiment per author and platform."""
    return authors.user_sentiment_profile(stored_posts(spark, data_dir))


USER_SENTIMENT_PROFILE_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT platform, "user", count(*) AS posts, count(DISTINCT id) AS distinct_posts,
           count(*) FILTER (label = 'positive') AS positive,
           count(*) FILTER (label = 'negative') AS negative, avg(sentiment_score) AS mean_score,
           min("timestamp") AS first_post, max("timestamp") AS last_post,
           last(sentiment_score ORDER BY "timestamp", processed_at, sentiment_score) AS latest_score
    FROM posts GROUP BY ALL
"""


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time features of each author's recent sentiment, and read them back."""
    ctx = RunContext(spark, data_dir)
    table = ctx.table("features", authors.HISTORY_FEATURES_SCHEMA)
    table.replace(authors.user_history_features(ctx.data.table("stored_posts")))
    return table.read()


USER_HISTORY_FEATURES_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}
    SELECT DISTINCT ON ("user", processed_at) "user", processed_at, count(*) OVER week AS posts_7d,
           count(*) FILTER (label = 'negative') OVER week AS negative_7d,
           avg(sentiment_score) OVER week AS mean_score_7d,
           (epoch_us(processed_at) - epoch_us(max(processed_at) OVER past)) / 1e6 AS idle_s
    FROM posts
    WINDOW week AS (PARTITION BY "user" ORDER BY processed_at
                    RANGE INTERVAL 168 HOURS PRECEDING EXCLUDE GROUP),
           past AS (PARTITION BY "user" ORDER BY processed_at
                    RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active authors, and daily authors of negative posts."""
    return authors.approx_active_users(stored_posts(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into four segments by their frequency of positive and negative posts."""
    return segments.segment_users(stored_posts(spark, data_dir))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and sessionize the stored posts by author, tracking sentiment change per session."""
    ctx = RunContext(spark, data_dir)
    table = followers.sessions_table(spark, ctx.path("sessions"))
    return ctx.replay_posts(followers.user_sessions, table, ["user", "sentiment_score"])


STREAM_USER_SESSIONS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    paused AS (
        SELECT *, "timestamp" > lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp")
                                    + INTERVAL 30 MINUTES AS starts
        FROM posts),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY "user" ORDER BY "timestamp") AS number
        FROM paused)
    SELECT "user", min("timestamp") AS session_start, max("timestamp") AS session_end,
           count(*) AS posts, avg(sentiment_score) AS mean_score,
           first(sentiment_score ORDER BY "timestamp", sentiment_score) AS first_score,
           last(sentiment_score ORDER BY "timestamp", sentiment_score) AS last_score
    FROM numbered GROUP BY "user", number
"""


def stream_negative_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored posts, alerting on each author's third consecutive negative post."""
    ctx = RunContext(spark, data_dir)
    alerts = ctx.table("alerts", followers.STREAK_ALERT)
    columns = ["user", "id", "sentiment_score"]
    return ctx.replay_posts(
        followers.streak_alerts, alerts, columns, PER_ROW_STATE_PARTITION_BYTES
    )


STREAM_NEGATIVE_STREAKS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    counted AS (
        SELECT *, sentiment_score AS s FROM posts
        QUALIFY row_number() OVER (
            PARTITION BY "user", id ORDER BY processed_at, "timestamp", sentiment_score) = 1)
    SELECT "user", id, processed_at, lag(id, 2) OVER author AS first_id,
           (s + lag(s) OVER author + lag(s, 2) OVER author) / 3 AS mean_score
    FROM counted WINDOW author AS (PARTITION BY "user" ORDER BY processed_at, "timestamp", id)
    QUALIFY s < -0.05 AND lag(s) OVER author < -0.05 AND lag(s, 2) OVER author < -0.05
        AND lag(s, 3, 0) OVER author >= -0.05
"""
