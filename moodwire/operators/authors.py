"""Per-author metrics. Data may be skewed: one account can write a large share of all posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.labels import is_negative, is_positive
from moodwire.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    seconds_between,
)
from moodwire.operators.ordered import (
    EXACT_SUM_TYPE,
    top_n_per_group,
    greatest,
    assign_range_blocks,
    total,
    with_preceding_aggregates,
    with_trailing_sums,
)
from moodwire.operators.reports import with_event_date

HISTORY_FEATURES_SCHEMA = """
    user STRING, processed_at TIMESTAMP, posts_7d BIGINT, negative_7d BIGINT,
    mean_score_7d DOUBLE, idle_s DOUBLE
"""

SESSION_GAP = 30 * MINUTE
STREAK_LENGTH = 3
# Sort order of an author's posts after deduplication by id.
STREAK_ORDER = ("processed_at", "timestamp", "id")

# 2^14 registers give a standard error of 0.8% in 8 KB.
_SKETCH_BITS = 14


def user_sentiment_profile(posts: DataFrame) -> DataFrame:
    """Summarise each author on each platform, to find advocates and critics."""
    latest = F.max(F.struct("timestamp", "processed_at", "sentiment_score"))
    # The distinct count makes Spark group by id first, which also mitigates author skew.
    return posts.groupBy("platform", "user").agg(
        F.count("*").alias("posts"),
        F.count_distinct("id").alias("distinct_posts"),
        F.count_if(is_positive()).alias("positive"),
        F.count_if(is_negative()).alias("negative"),
        F.avg("sentiment_score").alias("mean_score"),
        F.min("timestamp").alias("first_post"),
        latest["timestamp"].alias("last_post"),
        latest["sentiment_score"].alias("latest_score"),
    )


def user_history_features(posts: DataFrame) -> DataFrame:
    """Compute point-in-time features over the seven days before each of an author's batches."""
    batches = (
        posts.groupBy("user", "processed_at")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(is_negative()).alias("negative"),
            F.sum("sentiment_score").cast(EXACT_SUM_TYPE).alias("score_sum"),
        )
        .withColumn("micros", F.unix_micros("processed_at"))
    )
    sums = {"posts_7d": "posts", "negative_7d": "negative", "sum_7d": "score_sum"}
    trailing = with_trailing_sums(
        batches, ["user"], "micros", 7 * DAY * MICROS_PER_SECOND, "week", **sums
    )
    previous = greatest("processed_at")
    return with_preceding_aggregates(
        trailing, ["user"], "week", ["micros"], previous=previous
    ).select(
        "user",
        "processed_at",
        "posts_7d",
        "negative_7d",
        F.try_divide(F.col("sum_7d").cast("double"), "posts_7d").alias("mean_score_7d"),
        seconds_between("previous", "processed_at").alias("idle_s"),
    )


def approx_active_users(posts: DataFrame) -> DataFrame:
    """Estimate daily active users, daily users with negative posts, and trailing 7-day users.

    The table is read once: the weekly figure is a union of the daily HyperLogLog sketches.
    """
    # Hash first, because a sketch ignores empty strings.
    user_hash = F.xxhash64("user")
    negative_sketch = F.hll_sketch_agg(F.when(is_negative(), user_hash), _SKETCH_BITS)
    daily = (
        with_event_date(posts)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg(user_hash, _SKETCH_BITS).alias("sketch"),
            F.hll_sketch_estimate(negative_sketch).alias("negative_users"),
        )
        .withColumn("users", F.hll_sketch_estimate("sketch"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    )

    def current_day_value(name: str) -> Column:
        return F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)

    trailing = daily.groupBy(F.date_add("event_date", "age").alias("event_date")).agg(
        *map(current_day_value, ("posts", "users", "negative_users")),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users_7d"),
    )
    return trailing.filter(F.col("posts").isNotNull())


def to_single_post_sessions(posts: DataFrame) -> DataFrame:
    """Convert each post to its own session, as input for :func:`merge_sessions`."""
    event_time = F.col("timestamp")
    score = F.col("sentiment_score")
    return posts.select(
        "user",
        event_time.alias("session_start"),
        event_time.alias("session_end"),
        F.lit(1).cast("bigint").alias("posts"),
        score.alias("mean_score"),
        score.alias("first_score"),
        score.alias("last_score"),
    )


def merge_sessions(sessions: DataFrame, pause: int = SESSION_GAP) -> DataFrame:
    """Merge an author's sessions that overlap or are at most ``pause`` seconds apart.

    Sessions that start in the same time bucket of that length always merge. Pre-aggregating
    them leaves one row per bucket to sort, even for the most active author.
    """
    buckets = _merge_session_groups(sessions, period_number("session_start", pause))
    user_window = Window.partitionBy("user").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "is_break", seconds_between(previous_end, "session_start") > pause
    )
    numbered = flagged.withColumn("number", F.count_if("is_break").over(user_window))
    return _merge_session_groups(numbered, F.col("number"))


def negative_streaks(posts: DataFrame) -> DataFrame:
    """Return one row for each run of three or more consecutive negative posts by an author.

    The row is the run's third post, with the ``first_id`` and the ``mean_score`` of the first
    three. Each author's post ids must be unique.
    """
    blocks = assign_range_blocks(posts, ["user", *STREAK_ORDER], "block")
    non_negative_count = total((~is_negative()).cast("int"))
    runs = with_preceding_aggregates(
        blocks, ["user"], "block", STREAK_ORDER, run=non_negative_count
    )
    return (
        top_n_per_group(
            runs.filter(is_negative()), ["user", "run"], STREAK_ORDER, STREAK_LENGTH
        )
        .groupBy("user", "run")
        .agg(
            F.count("*").alias("length"),
            F.max_by(F.struct(*posts.columns), "position").alias("last"),
            F.min_by("id", "position").alias("first_id"),
            F.avg("sentiment_score").alias("mean_score"),
        )
        .filter(F.col("length") == STREAK_LENGTH)
        .select("last.*", "first_id", "mean_score")
    )


def _merge_session_groups(sessions: DataFrame, group_key: Column) -> DataFrame:
    first = F.min(F.struct("session_start", "first_score"))
    last = F.max(F.struct("session_end", "last_score"))
    merged = sessions.groupBy("user", group_key.alias("group")).agg(
        first["session_start"].alias("session_start"),
        last["session_end"].alias("session_end"),
        F.sum("posts").alias("posts"),
        (F.sum(F.col("mean_score") * F.col("posts")) / F.sum("posts")).alias(
            "mean_score"
        ),
        first["first_score"].alias("first_score"),
        last["last_score"].alias("last_score"),
    )
    return merged.drop("group")
