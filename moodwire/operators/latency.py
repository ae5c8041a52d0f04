"""Service level objective (SLO) metrics, computed from the service's output rows.

A *batch* is all rows with the same ``processed_at``, and a row's *lag* is the whole seconds
from its event time to its processing time. Client clock skew can make lags negative.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    lag_seconds,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from moodwire.operators.joins import join_lookup
from moodwire.operators.ordered import (
    MergeableAggregate,
    explode_range,
    compute_exact_percentiles,
    greatest,
    total,
    with_preceding_aggregates,
)
from moodwire.operators.reports import daily_summary
from moodwire.workspace import truncate_lineage

# SLO targets. 432 seconds of downtime per day corresponds to 99.5% availability.
LATENCY_SECONDS = 30
THROUGHPUT_PER_SECOND = 1000
FRESHNESS_SECONDS = 60
RECOVERY_SECONDS = 120
DAILY_DOWNTIME_SECONDS = 432

THROUGHPUT_WINDOW_SECONDS = 15
STALL_SECONDS = 60
WATERMARK_DELAYS = (10, 30, 60, 600, 3600, 86400)

_PERCENTILES = {"p50_lag_s": 0.5, "p95_lag_s": 0.95, "p99_lag_s": 0.99}


def latest_lag(posts: DataFrame, count: int = 10) -> DataFrame:
    """Return the lag of the most recently processed rows."""
    order = [F.desc("processed_at"), "id", "timestamp"]
    latest = (
        posts.select("id", "timestamp", "processed_at").orderBy(*order).limit(count)
    )
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return latest.select(
        position, "id", "processed_at", lag_seconds().alias("lag_seconds")
    )


def monitor(posts: DataFrame, day: date | None = None) -> DataFrame:
    """Return the :func:`latest_lag` rows, each with the daily summary for one day attached."""
    summary = daily_summary(posts, day).select(F.struct("*")).scalar()
    lags = latest_lag(posts)
    return lags.withColumn("summary", summary).select(*lags.columns, "summary.*")


def service_levels(posts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one row with exact p95 lag, peak throughput, freshness and their SLO statuses."""
    now = F.current_timestamp() if as_of is None else F.lit(as_of)
    latency = compute_exact_percentiles(
        _build_lag_histogram(posts), [], "lag", "posts", p95_lag_s=0.95
    )
    throughput_and_freshness = (
        posts.groupBy(period_number("processed_at", THROUGHPUT_WINDOW_SECONDS))
        .agg(F.count("*").alias("posts"), F.max("processed_at").alias("last"))
        .agg(
            (F.max("posts") / THROUGHPUT_WINDOW_SECONDS).alias("peak_rows_per_s"),
            seconds_between(F.max("last"), now).alias("freshness_s"),
        )
    )
    unioned = latency.unionByName(throughput_and_freshness, allowMissingColumns=True)
    slo_checks = {
        "latency_ok": F.col("p95_lag_s") < LATENCY_SECONDS,
        "throughput_ok": F.col("peak_rows_per_s") >= THROUGHPUT_PER_SECOND,
        "freshness_ok": F.col("freshness_s") < FRESHNESS_SECONDS,
    }
    metrics = unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
    return metrics.withColumns(slo_checks).fillna(False)


def hourly_latency(posts: DataFrame) -> DataFrame:
    """Compute exact lag percentiles and the latency SLO status for each processing hour."""
    histogram = _build_lag_histogram(
        posts, period_start("processed_at", HOUR).alias("hour_start")
    )
    slow_posts = F.when(F.col("lag") >= LATENCY_SECONDS, F.col("posts")).otherwise(0)
    hourly = compute_exact_percentiles(
        histogram,
        ["hour_start"],
        "lag",
        "posts",
        F.sum("posts").alias("posts"),
        F.max("lag").alias("max_lag_s"),
        F.sum(slow_posts).alias("slow_posts"),
        **_PERCENTILES,
    )
    meets_slo = (F.round("p95_lag_s", 6) < LATENCY_SECONDS).alias("latency_ok")
    return hourly.select(
        "hour_start", "posts", *_PERCENTILES, "max_lag_s", "slow_posts", meets_slo
    )


def approx_latency_percentiles(
    posts: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate lag percentiles per processing day and platform in one pass, using sketches."""
    quantiles = list(_PERCENTILES.values())
    estimates = F.percentile_approx(lag_seconds(), quantiles, round(1 / rank_error))
    return posts.groupBy(utc_date("processed_at").alias("report_date"), "platform").agg(
        F.count("*").alias("posts"),
        *(
            estimates[index].cast("double").alias(name)
            for index, name in enumerate(_PERCENTILES)
        ),
    )


def micro_batch_throughput(posts: DataFrame) -> DataFrame:
    """Return the size, interval, throughput and maximum lag of every micro-batch."""
    batches = _aggregate_batches(posts, F.max(lag_seconds()).alias("max_lag_s"))
    history = _with_preceding_batch_aggregates(
        batches, previous=greatest("processed_at"), before=total("posts")
    )
    interval = seconds_between("previous", "processed_at")
    return history.select(
        "processed_at",
        "posts",
        interval.alias("interval_s"),
        (F.col("posts") / interval).alias("rows_per_s"),
        "max_lag_s",
        (F.col("before") + F.col("posts")).alias("posts_so_far"),
    )


def processing_stalls(posts: DataFrame) -> DataFrame:
    """Detect stalls: a minute or more during which a post was pending and nothing was written."""
    return _detect_stalls(posts, _aggregate_batches(posts))


def daily_availability(posts: DataFrame) -> DataFrame:
    """Compute uptime per processing day; a stall that spans midnight counts toward both days."""
    batches = _aggregate_batches(posts)
    day_micros = DAY * MICROS_PER_SECOND
    stall_days = F.sequence(
        period_number("waiting_since", DAY), period_number("recovered_at", DAY)
    )
    start_micros = F.greatest(F.unix_micros("waiting_since"), F.col("day") * day_micros)
    end_micros = F.least(F.unix_micros("recovered_at"), (F.col("day") + 1) * day_micros)
    outages = (
        _detect_stalls(posts, batches)
        .withColumn("day", F.explode(stall_days))
        .select("day", (end_micros - start_micros).alias("down"))
    )
    day_range = batches.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    date_spine = explode_range(day_range, "day").withColumn("down", F.lit(0))
    downtime_seconds = F.sum("down") / MICROS_PER_SECOND
    return (
        outages.unionByName(date_spine)
        .groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("report_date"))
        .agg(
            F.count_if(F.col("down") > 0).alias("stalls"),
            downtime_seconds.alias("down_s"),
            (1 - downtime_seconds / DAY).alias("availability"),
            (downtime_seconds <= DAILY_DOWNTIME_SECONDS).alias("availability_ok"),
        )
    )


def watermark_delay_sizing(
    posts: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count the posts that would arrive late under each watermark delay, given in seconds.

    Posts with an event time after their processing time are excluded, as the windowed job
    ignores them.
    """
    eligible = posts.filter(F.col("timestamp") <= F.col("processed_at"))
    batches = _aggregate_batches(eligible, F.max("timestamp").alias("newest"))
    high_watermarks = _with_preceding_batch_aggregates(
        batches, high_mark=greatest("newest")
    ).select("processed_at", "high_mark")
    lateness_micros = F.unix_micros("high_mark") - F.unix_micros("timestamp")

    def late_post_stats(delay: int) -> Column:
        late_count = F.count_if(lateness_micros > delay * MICROS_PER_SECOND)
        return F.struct(
            F.lit(delay).alias("delay_s"),
            F.count("*").alias("posts"),
            late_count.alias("late_posts"),
            F.try_divide(late_count, F.count("*")).alias("late_share"),
        )

    return (
        join_lookup(
            eligible.select("processed_at", "timestamp"),
            high_watermarks,
            ["processed_at"],
        )
        .agg(F.array(*map(late_post_stats, delays)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _build_lag_histogram(posts: DataFrame, *keys: Column) -> DataFrame:
    return posts.groupBy(*keys, lag_seconds().alias("lag")).agg(
        F.count("*").alias("posts")
    )


def _aggregate_batches(posts: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per batch, materialized so that reuse does not rescan the table."""
    batches = posts.groupBy("processed_at").agg(
        F.count("*").alias("posts"), *aggregates
    )
    return truncate_lineage(
        batches.withColumn("day", period_number("processed_at", DAY))
    )


def _with_preceding_batch_aggregates(
    batches: DataFrame, **aggregates: MergeableAggregate
) -> DataFrame:
    return with_preceding_aggregates(batches, [], "day", ["processed_at"], **aggregates)


def _detect_stalls(posts: DataFrame, batches: DataFrame) -> DataFrame:
    batches_after_gap = (
        _with_preceding_batch_aggregates(batches, previous=greatest("processed_at"))
        .filter(seconds_between("previous", "processed_at") > STALL_SECONDS)
        .select("processed_at", "previous", "posts")
    )
    candidate_stalls = (
        join_lookup(
            posts.select("processed_at", "timestamp"),
            batches_after_gap,
            ["processed_at"],
        )
        .filter(F.col("timestamp") > F.col("previous"))
        .groupBy(F.col("processed_at").alias("recovered_at"))
        .agg(F.min("timestamp").alias("waiting_since"), F.max("posts").alias("backlog"))
    )
    duration = seconds_between("waiting_since", "recovered_at")
    return candidate_stalls.filter(duration >= STALL_SECONDS).select(
        "recovered_at",
        "waiting_since",
        duration.alias("stall_s"),
        "backlog",
        (duration < RECOVERY_SECONDS).alias("recovery_ok"),
    )
