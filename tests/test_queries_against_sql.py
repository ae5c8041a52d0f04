"""Tests that each named query matches its DuckDB reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from moodwire.operators import joins
from moodwire.plans.catalog import QUERIES, get_reference_sql
from moodwire.sources.tables import MergeTable
from tests.support import assert_same_rows, rows, run_sql

WALL_CLOCK_COLUMNS = {"processed_at", "last_processed"}


def compare(spark, name: str, data_dir: str) -> int:
    started_at = datetime.now(UTC) - timedelta(milliseconds=1)
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(get_reference_sql(name), data_dir)
    assert_same_rows(rows(actual, *expected.column_names), rows(expected))
    extra_columns = set(actual.column_names) - set(expected.column_names)
    assert extra_columns <= WALL_CLOCK_COLUMNS | {"value"}
    for column in extra_columns & WALL_CLOCK_COLUMNS:
        assert all(
            started_at <= ts <= datetime.now(UTC) for (ts,) in rows(actual, column)
        )
    return actual.num_rows


class TestEveryQuery:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, dataset):
        """Run the selected comparisons concurrently, as small queries spend most time waiting."""
        cases = [
            item.callspec.params for item in request.session.items if item.cls is cls
        ]
        with ThreadPoolExecutor(4) as pool:
            yield {
                (name, kind): pool.submit(compare, spark, name, dataset(kind))
                for name, kind in ((case["name"], case["kind"]) for case in cases)
            }
            pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if get_reference_sql(name)]
    )
    def test_matches_reference_sql(self, comparisons, name, kind):
        assert comparisons[name, kind].result() > 0 or kind == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_handles_empty_tables(spark, dataset, name):
    actual = QUERIES[name](spark, dataset("empty")).collect()
    assert [row[0] for row in actual] == ([0] if name == "synthetic_load_run" else [])


@pytest.mark.parametrize(
    "name",
    ["consumer_lag", "processing_stalls", "watermark_delay_sizing", "most_polar_posts"],
)
def test_matches_reference_sql_when_lookup_is_too_large_to_broadcast(
    spark, dataset, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    compare(spark, name, dataset("awkward"))


@pytest.mark.parametrize(
    "name",
    [
        "upsert_from_both_transports",
        "incremental_daily_rollup",
        "stream_sliding_polarity",
        "stream_user_sessions",
        "stream_negative_streaks",
    ],
)
def test_matches_reference_sql_when_table_is_too_large_to_rewrite(
    spark, dataset, monkeypatch, name
):
    monkeypatch.setattr(MergeTable, "REWRITE_BYTES", 0)
    monkeypatch.setattr(MergeTable, "REWRITE_FACTOR", 0)
    compare(spark, name, dataset("awkward"))
