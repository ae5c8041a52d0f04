"""Hourly and weekly trends in post volume and sentiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.labels import LABELS, is_negative, sentiment_label
from moodwire.functions.times import HOUR, period_number, utc_date
from moodwire.operators.ordered import EXACT_SUM_TYPE, explode_range, with_trailing_sums
from moodwire.workspace import truncate_lineage

BASELINE_HOURS = 168


def hourly_sentiment_trend(posts: DataFrame) -> DataFrame:
    """Return gap-filled hourly post counts and mean scores, with rolling 24-hour values."""
    hourly = truncate_lineage(_aggregate_hourly(posts))
    bounds = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    filled = explode_range(bounds, "hour").join(hourly, "hour", "left").fillna(0)
    series = with_trailing_sums(
        filled, [], "hour", 23, earlier="posts", earlier_sum="score_sum"
    )
    posts_24h = F.col("posts") + F.col("earlier")
    sum_24h = (F.col("score_sum") + F.col("earlier_sum")).cast("double")
    return series.select(
        _hour_start(),
        "posts",
        F.try_divide(F.col("score_sum").cast("double"), "posts").alias("mean_score"),
        posts_24h.alias("posts_24h"),
        F.try_divide(sum_24h, posts_24h).alias("mean_score_24h"),
    )


def negative_spikes(posts: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return the hours whose negative post count has a z-score above ``z_threshold``.

    The baseline is the prior week's negative share, Laplace-smoothed so it is never 0 or 1.
    """
    hourly = with_trailing_sums(
        _aggregate_hourly(posts),
        [],
        "hour",
        BASELINE_HOURS,
        earlier="posts",
        earlier_negative="negative",
    )
    share = (F.col("earlier_negative") + 1) / (F.col("earlier") + 2)
    expected = F.col("posts") * share
    z_score = (F.col("negative") - expected) / F.sqrt(expected * (1 - share))
    return hourly.filter(
        (F.col("earlier") > 0) & (F.round(z_score, 6) > z_threshold)
    ).select(
        _hour_start(),
        "posts",
        "negative",
        share.alias("baseline_share"),
        z_score.alias("z_score"),
    )


def sentiment_drift(posts: DataFrame) -> DataFrame:
    """Compute the week-over-week population stability index (PSI) of each platform's labels.

    Weeks start on Monday. Each label count is smoothed by 0.5 to keep the index finite.
    """
    week_start = F.trunc(utc_date("timestamp"), "week").alias("week_start")
    weekly = posts.groupBy("platform", week_start).agg(
        F.count("*").alias("posts"),
        F.avg("sentiment_score").alias("mean_score"),
        *(
            (
                (F.count_if(sentiment_label() == label) + 0.5) / (F.count("*") + 1.5)
            ).alias(label)
            for label in LABELS
        ),
    )
    platform_window = Window.partitionBy("platform").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(platform_window)) == 7
    )

    def lag_one_week(col_name: str) -> Column:
        return F.when(is_consecutive, F.lag(col_name).over(platform_window))

    def psi_term(label: str) -> Column:
        return (F.col(label) - lag_one_week(label)) * F.ln(
            F.col(label) / lag_one_week(label)
        )

    drift_cols = {
        "previous_mean": lag_one_week("mean_score"),
        "stability_index": sum(map(psi_term, LABELS)),
    }
    return weekly.withColumns(drift_cols).drop(*LABELS)


def _aggregate_hourly(posts: DataFrame) -> DataFrame:
    return posts.groupBy(period_number("timestamp", HOUR).alias("hour")).agg(
        F.count("*").alias("posts"),
        F.count_if(is_negative()).alias("negative"),
        F.sum("sentiment_score").cast(EXACT_SUM_TYPE).alias("score_sum"),
    )


def _hour_start() -> Column:
    return F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
