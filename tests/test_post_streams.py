"""Tests for streams over scored posts: late data, micro-batch boundaries and batch retries."""

from collections import defaultdict
from datetime import timedelta
from functools import partial
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from moodwire.cli.streams import STREAMING_QUERIES
from moodwire.plans.dashboard import watermarked_summary
from moodwire.schemas import STORED_POST_SCHEMA
from moodwire.sources.datasets import stored_posts
from moodwire.sources.replay import write_to_inbox
from moodwire.sources.transports import stream_files
from moodwire.streaming import authors, latency, runner, windows
from tests.support import START, assert_same_rows, at, column, post, posts, rows


@pytest.fixture(params=["unbroken", "every batch repeated"])
def watch(request, spark, tmp_path, drain, monkeypatch):
    """Return a function that writes one input batch, restarts a job and reads its output table."""
    original_for_each_batch = runner.for_each_batch
    failed_loads = set()

    def fail_each_batch_once(stream_df, write, *settings):
        def write_then_fail(batch_df, load):
            write(batch_df, load)
            if load not in failed_loads:
                failed_loads.add(load)
                raise RuntimeError("failure after the write")

        return original_for_each_batch(stream_df, write_then_fail, *settings)

    if request.param != "unbroken":
        for module in (authors, latency, runner, windows):
            monkeypatch.setattr(module, "for_each_batch", fail_each_batch_once)

    def run_batch(query_name, *batch):
        job, open_table = STREAMING_QUERIES[query_name]
        inbox = str(tmp_path / "inbox")
        table = open_table(spark, str(tmp_path / "table"))
        write_to_inbox(posts(*batch), inbox)
        while True:
            try:
                job(
                    stream_files(spark, inbox, STORED_POST_SCHEMA), table, drain
                ).awaitTermination()
                return table.read()
            except StreamingQueryException as error:
                if "failure after the write" not in str(error):
                    raise

    return run_batch


def test_window_is_emitted_once_when_it_closes(watch):
    run_batch = partial(watch, "windows")
    assert (
        run_batch(
            post(time=1), post(time=39.999), post(time=9000, processed=40)
        ).count()
        == 0
    )
    assert rows(
        run_batch(post(time=20), post(time=40)), "window_start", "total_records"
    ) == [(at(0), 2)]
    closed_windows_df = run_batch(post(time=5, processed=99), post(time=1000))
    assert rows(closed_windows_df, "window_start", "total_records") == [
        (at(0), 2),
        (at(30), 2),
    ]


def test_pre_epoch_window_reports_polarity_counts_and_last_processed_time(watch):
    start_s = -2_400_000_000
    scores = [0.01, 0.9, 0.0, -0.01]
    window_posts = [
        post(time=start_s + n, score=s, processed=start_s + 50 - n)
        for n, s in enumerate(scores)
    ]
    closed_windows_df = watch("windows", *window_posts, post(time=start_s + 40))
    assert rows(closed_windows_df) == [
        (at(start_s), at(start_s + 30), 4, 2, 1, at(start_s + 50))
    ]


def test_late_post_updates_daily_rollup(watch):
    watch("rollup", post(score=1.0), post(time=900_000))
    rollup_df = watch("rollup", post(score=-0.5, processed=900_001), post(platform=""))
    assert_same_rows(
        rows(
            rollup_df.filter("event_date = '2025-06-10'"),
            "platform",
            "total_records",
            "mean_score",
        ),
        [(None, 2, 0.25), ("", 1, 0.0)],
    )


def test_late_post_updates_its_four_sliding_windows(watch):
    watch("polarity", post(time=0), post(time=900_000))
    polarity_df = watch("polarity", post(time=900, processed=900_001))
    assert [count for _, count in rows(polarity_df, "window_start", "posts")][:5] == [
        1,
        2,
        2,
        2,
        1,
    ]


def test_late_post_merges_two_sessions(watch):
    assert (
        watch("sessions", post(time=0, score=0.3), post(time=3600, score=-0.9)).count()
        == 2
    )
    sessions_df = watch("sessions", post(time=1800), post(time=5400.000001))
    assert_same_rows(
        rows(sessions_df)[:1], [("ann", at(0), at(3600), 3, -0.2, 0.3, -0.9)]
    )
    assert sessions_df.count() == 2


def test_streak_spans_batches_and_alerts_once(watch):
    def run_batch(second, *post_scores):
        batch = [
            post(post_id, time=second, score=score) for post_id, score in post_scores
        ]
        return rows(watch("streaks", *batch), "id", "first_id")

    assert run_batch(1, ("a", -0.5), ("b", -0.5), ("b", -0.5)) == []
    assert run_batch(2, ("a", 0.9), ("c", -0.5)) == [("c", "a")]
    assert run_batch(3, ("d", -0.5), ("e", -0.05), ("f", -0.5)) == [("c", "a")]
    assert run_batch(4, ("g", -0.5), ("h", -0.5), ("i", -0.5)) == [
        ("c", "a"),
        ("h", "f"),
    ]


def test_history_is_loaded_only_for_authors_with_new_negative_posts(watch, monkeypatch):
    original_negative_streaks = authors.negative_streaks
    candidate_ids_per_call = []

    def spy_negative_streaks(candidates_df):
        candidate_ids_per_call.append(column(candidates_df, "id"))
        return original_negative_streaks(candidates_df)

    monkeypatch.setattr(authors, "negative_streaks", spy_negative_streaks)
    watch("streaks", post("a1", "ann", score=-0.5), post("b1", "bob", score=-0.5))
    watch(
        "streaks",
        post("a2", "ann", time=1, score=-0.5),
        post("b2", "bob", time=1, score=0.5),
    )
    assert set(candidate_ids_per_call[-1]) == {"a1", "a2", "b2"}


def test_batch_without_negative_posts_resets_streaks_only_for_new_scored_posts(watch):
    middle_post_by_user = {
        "ann": ("c", 0.5),
        "bob": ("c", None),
        "cy": ("c", float("nan")),
        "": ("a", 0.5),
    }
    users = [*middle_post_by_user, "silent", None]
    watch(
        "streaks",
        *(
            post(post_id, user, score=-0.5)
            for user in users
            for post_id in (None, "a", "a")
        ),
    )
    non_negative_posts = [
        post(post_id, user, time=1, score=score)
        for user, (post_id, score) in middle_post_by_user.items()
    ]
    watch("streaks", *non_negative_posts)
    alerts_df = watch(
        "streaks", *(post("d", user, time=2, score=-0.5) for user in users)
    )
    expected = [(user, "d", None) for user in ("", "bob", "silent")]
    assert rows(alerts_df, "user", "id", "first_id") == expected


def test_latency_alert_is_active_only_while_window_violates_slo(watch):
    assert rows(watch("latency", post(time=-30, processed=0))) == [(at(0), 1, 1, 30)]
    assert rows(watch("latency", *[post(time=1)] * 18)) == [(at(0), 19, 1, 30)]
    assert rows(watch("latency", post(time=299))) == []


def test_latency_alert_is_not_rewritten_by_later_batches(spark, watch, tmp_path):
    for window in range(3):
        alerts_df = watch(
            "latency", post(time=-99, processed=300 * window), post(time=9000 + window)
        )
    assert alerts_df.count() == spark.read.parquet(str(tmp_path / "table")).count() == 3


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_closed_windows_include_all_on_time_posts_and_may_include_late_posts(
    spark, dataset, kind
):
    post_rows = rows(stored_posts(spark, dataset(kind)), "processed_at", "timestamp")
    window_duration = timedelta(seconds=30)
    watermark_delay = timedelta(seconds=10)
    on_time_counts, total_counts, max_event_time = (
        defaultdict(int),
        defaultdict(int),
        None,
    )
    for processed_at, batch in groupby(post_rows, key=lambda row: row[0]):
        event_times = [
            event_time for _, event_time in batch if event_time <= processed_at
        ]
        for event_time in event_times:
            end = event_time - (event_time - START) % window_duration + window_duration
            total_counts[end] += 1
            on_time_counts[end] += (
                max_event_time is None or end + watermark_delay > max_event_time
            )
        max_event_time = max(filter(None, [max_event_time, *event_times]), default=None)
    actual = dict(
        rows(watermarked_summary(spark, dataset(kind)), "window_end", "total_records")
    )
    closed_windows = {
        end for end in total_counts if end + watermark_delay <= max_event_time
    }
    assert actual and set(actual) <= closed_windows
    assert all(
        on_time_counts[end] <= actual.get(end, 0) <= total_counts[end]
        for end in closed_windows
    )
