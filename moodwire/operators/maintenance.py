"""Warehouse table maintenance: retention, compaction, rescoring and repair."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.labels import sentiment_label
from moodwire.functions.times import midnight, seconds_between
from moodwire.operators.ordered import latest_per_key
from moodwire.operators.parsing import stamp_processed_at
from moodwire.operators.repair import recover_posts
from moodwire.operators.reports import with_event_date
from moodwire.operators.scoring import Scorer
from moodwire.operators.validation import parse_valid_posts
from moodwire.schemas import BASE_POST_SCHEMA, STORED_COLUMNS, STORED_POST_SCHEMA
from moodwire.sources.tables import RETENTION_DAYS, DayTable

COMPACTED_POST_SCHEMA = f"{STORED_POST_SCHEMA}, copies BIGINT NOT NULL"

RECOVERED_POST_SCHEMA = f"""
    topic_partition BIGINT, topic_offset BIGINT, message_id BIGINT, {STORED_POST_SCHEMA},
    repairs STRING NOT NULL
"""

RESCORED_POST_SCHEMA = f"""
    {BASE_POST_SCHEMA}, processed_at TIMESTAMP NOT NULL, previous_score DOUBLE NOT NULL,
    sentiment_score DOUBLE NOT NULL, label_changed BOOLEAN NOT NULL
"""

_RECENCY_ORDER = (
    "processed_at",
    "timestamp",
    "sentiment_score",
    "text",
    "user",
    "platform",
)


def filter_by_retention(
    posts: DataFrame, as_of: date, days: int = RETENTION_DAYS
) -> DataFrame:
    """Filter posts to the retention period, for tables whose expiry is managed externally."""
    cutoff_date = as_of - timedelta(days - 1)
    if "event_date" in posts.columns:
        return posts.filter(F.col("event_date") >= cutoff_date)
    return posts.filter(F.col("timestamp") >= midnight(cutoff_date))


def get_latest_versions(posts: DataFrame) -> DataFrame:
    """Return the most recently processed row per id, with the id's row count as ``copies``."""
    copies = F.count("*").alias("copies")
    return latest_per_key(posts.select(*STORED_COLUMNS), ["id"], _RECENCY_ORDER, copies)


def compact(posts: DataFrame, table: DayTable) -> None:
    """Overwrite a :data:`COMPACTED_POST_SCHEMA` table with the latest version of each post."""
    table.replace(get_latest_versions(posts), dated_like=posts)


def find_edited_posts(posts: DataFrame) -> DataFrame:
    """Find ids stored with multiple distinct texts and compare their first and last scores.

    This is the history that :func:`get_latest_versions` discards.
    """
    version = F.struct("processed_at", "timestamp", "sentiment_score")
    first, last = F.min(version), F.max(version)
    histories = posts.groupBy("id").agg(
        F.count_distinct(F.unhex(F.sha2("text", 256))).alias("versions"),
        seconds_between(first["processed_at"], last["processed_at"]).alias("span_s"),
        first["sentiment_score"].alias("first_score"),
        last["sentiment_score"].alias("last_score"),
    )
    label_changed = sentiment_label("first_score") != sentiment_label("last_score")
    return histories.filter(F.col("versions") > 1).withColumn(
        "label_changed", label_changed
    )


def rescore(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Rescore stored posts, adding ``previous_score`` and a ``label_changed`` flag."""
    rescored = scorer(posts.withColumn("previous_score", F.col("sentiment_score")))
    label_changed = sentiment_label("previous_score") != sentiment_label()
    return rescored.withColumn("label_changed", label_changed)


def backfill_days(
    messages: DataFrame,
    scorer: Scorer,
    table: DayTable,
    start_date: date,
    end_date: date,
) -> None:
    """Rebuild the partitions from ``start_date`` through ``end_date`` from retained messages.

    Existing rows for every event date in the range are deleted, even if no message replaces them.
    """
    if start_date > end_date:
        raise ValueError(f"the first day, {start_date}, is after the last, {end_date}")
    posts = with_event_date(parse_valid_posts(messages)).filter(
        F.col("event_date").between(start_date, end_date)
    )
    publish_times = messages.select(F.col("published_at").alias("timestamp"))
    table.replace(
        stamp_processed_at(scorer(posts)),
        start_date,
        end_date,
        dated_like=publish_times,
    )


def reprocess_quarantine(rejected: DataFrame, scorer: Scorer, table: DayTable) -> None:
    """Recover and score quarantined posts, add ``processed_at`` and overwrite ``table``.

    A separate table keeps inferred timestamps from silently mixing with producer-supplied ones.
    """
    table.replace(stamp_processed_at(scorer(recover_posts(rejected))))


def find_missing_records(
    source: DataFrame, target: DataFrame, key: Column
) -> DataFrame:
    """Return one ``source`` row for each non-null ``key`` missing from ``target``.

    Both sides are deduplicated first to reduce the shuffle for heavily duplicated keys.
    """
    existing_keys = target.select(key.alias("_key")).distinct()
    candidates = source.withColumn("_key", key).dropDuplicates(["_key"])
    return candidates.join(existing_keys, "_key", "anti").drop("_key")
