"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from moodwire.operators.authors import approx_active_users
from moodwire.operators.latency import approx_latency_percentiles
from moodwire.sources.datasets import stored_posts
from tests.support import START, rows


@pytest.fixture(params=["sample", "awkward", "crowded"])
def stored(request, spark, dataset):
    """Return stored posts; "crowded" has high enough cardinality to make sketches approximate."""
    if request.param != "crowded":
        return stored_posts(spark, dataset(request.param))
    epoch_seconds = F.lit(START).cast("bigint") + F.col("id") * 3
    return spark.range(120_000).select(
        F.pmod(F.hash("id"), F.lit(70_000)).cast("string").alias("user"),
        F.lit("chat").alias("platform"),
        F.timestamp_seconds(
            epoch_seconds - F.pmod(F.xxhash64("id"), F.lit(50_000))
        ).alias("timestamp"),
        F.sin("id").alias("sentiment_score"),
        F.timestamp_seconds(epoch_seconds).alias("processed_at"),
    )


def test_approx_latency_percentiles_rank_error_is_within_half_a_percent(stored):
    latencies = defaultdict(list)
    for platform, event_time, processed_at in rows(
        stored, "platform", "timestamp", "processed_at"
    ):
        latencies[processed_at.date(), platform].append(
            int((processed_at - event_time).total_seconds())
        )
    actual = rows(approx_latency_percentiles(stored))
    assert len(actual) == len(latencies)
    for day, platform, count, *estimates in actual:
        sorted_latencies = sorted(latencies[day, platform])
        assert count == len(sorted_latencies) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


def test_approx_active_users_error_is_within_five_percent(stored):
    posts_by_day = defaultdict(list)
    for user, event_time, score in rows(stored, "user", "timestamp", "sentiment_score"):
        posts_by_day[event_time.date()].append((user, score))
    actual = rows(approx_active_users(stored))
    assert [row[:2] for row in actual] == sorted(
        (day, len(posts)) for day, posts in posts_by_day.items()
    )
    for day, _, *estimates in actual:
        week_posts = [
            post
            for days_ago in range(7)
            for post in posts_by_day.get(day - timedelta(days_ago), [])
        ]
        groups = (
            posts_by_day[day],
            [post for post in posts_by_day[day] if post[1] < -0.05],
            week_posts,
        )
        for estimate, group in zip(estimates, groups, strict=True):
            exact_count = len({user for user, _ in group})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
