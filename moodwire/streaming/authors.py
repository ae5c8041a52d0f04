"""Per-author sessionization and negative streak detection over a stream of scored posts.

Neither job keeps per-author state in a single task, where skew from one high-volume account would
delay every batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.labels import is_negative
from moodwire.operators.authors import (
    STREAK_LENGTH,
    STREAK_ORDER,
    to_single_post_sessions,
    merge_sessions,
    negative_streaks,
)
from moodwire.operators.ordered import top_n_per_group
from moodwire.sources.tables import Appendable, MergeTable
from moodwire.streaming.runner import StreamSettings, for_each_batch
from moodwire.workspace import cached

SESSION = """
    user STRING, session_start TIMESTAMP, session_end TIMESTAMP, posts BIGINT, mean_score DOUBLE,
    first_score DOUBLE, last_score DOUBLE
"""

STREAK_ALERT = (
    "user STRING, id STRING, processed_at TIMESTAMP, first_id STRING, mean_score DOUBLE"
)

_RECENT_POST = """
    user STRING, id STRING, processed_at TIMESTAMP, timestamp TIMESTAMP, sentiment_score DOUBLE
"""


def sessions_table(spark: SparkSession, path: str) -> MergeTable:
    """Open a table with one row per author and session, including active sessions."""
    return MergeTable(spark, path, SESSION, merge_sessions, ["user"])


def user_sessions(
    posts: DataFrame, table: MergeTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert sessions into a :func:`sessions_table`. A post may extend a session or merge two."""
    return for_each_batch(to_single_post_sessions(posts), table.upsert, settings)


def streak_alerts(
    posts: DataFrame, alerts: Appendable, settings: StreamSettings
) -> StreamingQuery:
    """Append an alert when an author's third consecutive negative post arrives.

    Posts must arrive in ``processed_at`` order. Each author's most recent posts are stored with
    the checkpoint and combined with new posts, so streaks are detected across batches.
    """
    path = f"{settings.checkpoint}/recent_posts"
    recent_posts = MergeTable(
        posts.sparkSession, path, _RECENT_POST, _get_latest_posts_per_user, ["user"]
    )

    def write_batch(new_posts: DataFrame, load: str) -> None:
        with cached(new_posts):
            # Only negative posts trigger alerts, so read the history of their authors only.
            history = recent_posts.read_matching(new_posts.filter(is_negative()))
            flagged_posts = new_posts.withColumn("is_fresh", F.lit(True))
            streaks = negative_streaks(
                flagged_posts.unionByName(history, allowMissingColumns=True)
            )
            # Write alerts first: until they are published, a retry must see the same history.
            alerts.append(streaks.filter("is_fresh"), load)
            recent_posts.upsert(new_posts, load)

    return for_each_batch(
        _get_first_occurrences(posts), write_batch, settings, "update"
    )


def _get_first_occurrences(posts: DataFrame) -> DataFrame:
    """Return the earliest row per ``(user, id)``, only in the batch where the key first appears."""
    timestamped = posts.withColumn("batch_time", F.current_timestamp())
    aggregated = timestamped.groupBy("user", "id").agg(
        F.min(F.struct("processed_at", "timestamp", "sentiment_score")).alias(
            "earliest"
        ),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return aggregated.filter("is_new").select("user", "id", "earliest.*")


def _get_latest_posts_per_user(posts: DataFrame) -> DataFrame:
    newest_first = [F.desc(name) for name in STREAK_ORDER]
    return top_n_per_group(posts, ["user"], newest_first, STREAK_LENGTH).drop(
        "position"
    )
