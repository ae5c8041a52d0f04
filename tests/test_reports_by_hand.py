"""Tests for reports on small synthetic inputs with hand-calculated expected results."""

import json
from datetime import date
from math import log

from moodwire import schemas
from moodwire.operators import latency, maintenance, offsets, quality, reports, trends
from moodwire.operators.repair import recover_posts
from moodwire.operators.validation import check_messages, filter_rejected
from tests.awkward import DAY
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    messages,
    payload,
    post,
    posts,
    rows,
)

JUNE_9, JUNE_10, JUNE_11, JUNE_16, JUNE_30 = (
    date(2025, 6, day) for day in (9, 10, 11, 16, 30)
)
SECONDS_PER_HOUR = 3600


def test_service_levels():
    # With lags of 0, 10 and 40 s, p95 interpolates to 10 + 0.9 * (40 - 10) = 37 s.
    posts_df = posts(
        post(time=0), post(time=4, processed=14), post(time=0, processed=40)
    )
    actual = rows(latency.service_levels(posts_df, as_of=at(99.5)))
    assert_same_rows(actual, [(37.0, 2 / 15, 59.5, False, False, True)])


def test_latest_lag_breaks_ties_by_id_and_truncates_toward_zero():
    posts_df = posts(
        post("z"), post("b", time=8.1, processed=10), post("a", time=11.9, processed=10)
    )
    assert rows(latency.latest_lag(posts_df, 2)) == [
        (1, "a", at(10), -1),
        (2, "b", at(10), 1),
    ]


def test_monitor_handles_day_without_posts():
    result_df = latency.monitor(posts(post(time=0, processed=5)), JUNE_11)
    assert rows(result_df) == [(1, "p", at(5), 5, 0, 0, 0, None)]


def test_polarity_gauge():
    posts_df = posts(
        post(platform="x", score=1.0), post(score=0.5), post(time=DAY, score=-0.6)
    )
    gauge_df = reports.polarity_gauge(posts_df)
    assert_same_rows(
        rows(gauge_df, "level", "event_date", "platform", "total_posts", "mean_score"),
        [
            ("all", None, None, 3, 0.3),
            ("day", JUNE_10, None, 2, 0.75),
            ("day", JUNE_11, None, 1, -0.6),
            ("platform", None, "x", 1, 1.0),
            ("platform", None, None, 2, -0.05),
            ("day_platform", JUNE_10, "x", 1, 1.0),
            ("day_platform", JUNE_10, None, 1, 0.5),
            ("day_platform", JUNE_11, None, 1, -0.6),
        ],
    )


def test_consumer_lag():
    # Offset n is published at second n.
    topic_df = messages(*[b""] * 10)
    commits_df = create_df(
        [("g", 0, 2, at(5.5)), ("g", 0, 10, at(20))], schemas.OFFSET_COMMIT_SCHEMA
    )
    lag_df = offsets.consumer_lag(commits_df, topic_df)
    assert rows(lag_df, "next_offset", "end_offset", "offset_lag", "oldest_age_s") == [
        (2, 6, 4, 3.5),
        (10, 10, 0, None),
    ]


def test_processing_gap_counts_as_stall_only_with_backlog():
    backlog = [post(time=10, processed=100), post(time=50, processed=100)]
    posts_df = posts(post(time=0), *backlog, post(time=990, processed=1000))
    assert rows(latency.processing_stalls(posts_df)) == [
        (at(100), at(10), 90.0, 2, True)
    ]


def test_stall_spanning_midnight_reduces_availability_for_both_days():
    posts_df = posts(post(time=0), post(time=DAY - 864, processed=DAY + 432))
    assert_same_rows(
        rows(latency.daily_availability(posts_df)),
        [(JUNE_10, 1, 864.0, 0.99, False), (JUNE_11, 1, 432.0, 0.995, True)],
    )


def test_negative_spikes():
    # Eight neutral posts give a baseline negative rate of 1/10, so four negative posts
    # have a z-score of 3.6 / 0.6.
    negative_posts = [
        post(time=hour * SECONDS_PER_HOUR, score=-1.0) for hour in (1, 1, 1, 1, 2)
    ]
    posts_df = posts(*[post()] * 8, *negative_posts)
    assert_same_rows(
        rows(trends.negative_spikes(posts_df)), [(at(SECONDS_PER_HOUR), 4, 4, 0.1, 6.0)]
    )


def test_sentiment_drift_compares_only_consecutive_weeks():
    # The smoothed label distribution shifts from (0.6, 0.2, 0.2) to (0.2, 0.6, 0.2).
    posts_df = posts(
        post(score=1.0), post(time=6 * DAY, score=-1.0), post(time=20 * DAY)
    )
    assert_same_rows(
        rows(
            trends.sentiment_drift(posts_df),
            "week_start",
            "previous_mean",
            "stability_index",
        ),
        [(JUNE_9, None, None), (JUNE_16, 1.0, 0.8 * log(3)), (JUNE_30, None, None)],
    )


def test_find_edited_posts_detects_text_changes_and_ignores_replays():
    versions = [
        post("a", text="yes", score=0.5),
        post("a", text="no", score=-0.5, processed=7.5),
    ]
    posts_df = posts(*versions, *versions, post("b"), post("b", processed=9))
    assert rows(maintenance.find_edited_posts(posts_df)) == [
        ("a", 2, 7.5, 0.5, -0.5, True)
    ]


def test_transport_overlap():
    topic_df = messages(payload("a"), payload("b"), payload("c"), payload("c"))
    deliveries = [
        (1, at(5), payload("a")),
        (2, at(0), payload("b")),
        (3, at(SECONDS_PER_HOUR), payload("d")),
    ]
    assert rows(
        quality.compute_transport_overlap(
            topic_df, create_df(deliveries, schemas.QUEUE_DELIVERY_SCHEMA)
        )
    ) == [
        (at(0), 1, 0, 2, 1, 1, 2.0),
        (at(SECONDS_PER_HOUR), 0, 1, 0, 0, 0, None),
    ]


def test_recovers_posts_from_malformed_payloads():
    messages_df = messages(
        json.dumps(payload("a").decode()).encode(),
        payload(None, ID="b"),
        payload("c", timestamp=int(at(9).timestamp()) * 10**6),
        payload("d", timestamp=None),
        payload("hopeless", text=None),
    )
    recovered_df = recover_posts(
        filter_rejected(check_messages(messages_df)).select(*messages_df.columns)
    )
    assert rows(recovered_df, "id", "timestamp", "repairs") == [
        ("a", at(0), "unwrapped"),
        ("b", at(0), "capitals"),
        ("c", at(9), "microseconds"),
        ("d", at(3), "publication_time"),
    ]
