"""Tests for table loads, versioning, partitioning and maintenance."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from moodwire.operators import maintenance
from moodwire.operators.reports import with_event_date
from moodwire.operators.scoring import score_with
from moodwire.plans.warehouse import consolidate_days
from moodwire.schemas import DELIVERED_POST_SCHEMA, STORED_COLUMNS, STORED_POST_SCHEMA
from moodwire.sources.datasets import stored_posts
from moodwire.sources.folders import Folder
from moodwire.sources.tables import (
    DayTable,
    MergeTable,
    Table,
    read_table,
    list_superseded_folders,
)
from tests.awkward import DAY
from tests.support import (
    assert_same_rows,
    column,
    create_df,
    messages,
    payload,
    get_physical_plan,
    post,
    posts,
    rows,
)

JUNE_10, JUNE_11, JUNE_12 = (date(2025, 6, day) for day in (10, 11, 12))


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def create_three_days_of_posts(prefix=""):
    return posts(*(post(id=f"{prefix}{day}", time=day * DAY) for day in range(3)))


@pytest.fixture
def table(spark, tmp_path):
    return DayTable(spark, str(tmp_path))


@pytest.mark.parametrize("kind", [Table, DayTable])
def test_append_is_idempotent_even_after_replace(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), STORED_POST_SCHEMA)
    assert table.read().count() == 0
    for load_id in ("first", "first", "second"):
        table.append(create_three_days_of_posts(), load_id)
    assert table.read().count() == 6
    table.replace(create_three_days_of_posts("new"))
    table.append(create_three_days_of_posts(), "second")
    assert column(read_table(spark, str(tmp_path), STORED_POST_SCHEMA), "id") == [
        "new0",
        "new1",
        "new2",
    ]


def test_retry_completes_partially_committed_load(table, monkeypatch):
    original_move = Folder.move_to

    def fail_move_for_one_partition(self, target):
        if "2025-06-11" in target.path:
            raise OSError("storage is down")
        original_move(self, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Folder, "move_to", fail_move_for_one_partition)
        table.append(create_three_days_of_posts(), "batch")
    table.append(create_three_days_of_posts(), "batch")
    assert column(table.read(), "id") == ["0", "1", "2"]


def test_retried_task_writes_rows_exactly_once(table):
    def make_scorer():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")
        return len

    table.append(score_with(create_three_days_of_posts(), make_scorer))
    assert column(table.read(), "id") == ["0", "1", "2"]


@pytest.mark.parametrize(
    "name", [name for name in STORED_COLUMNS if name != "platform"]
)
def test_not_null_violation_raises_and_leaves_table_unchanged(table, tmp_path, name):
    table.replace(create_three_days_of_posts())
    files_before = list_parquet_files(tmp_path)
    with pytest.raises(Exception, match=f"column {name} must not be null"):
        table.replace(
            create_three_days_of_posts().withColumn(
                name, F.when(F.col("id") != "1", F.col(name))
            )
        )
    assert list_parquet_files(tmp_path) == files_before and table.read().count() == 3


def test_append_rejects_missing_column_and_unsafe_load_id(table):
    with pytest.raises(ValueError, match="user"):
        table.append(create_three_days_of_posts().drop("user"))
    with pytest.raises(ValueError, match="load's name"):
        table.append(create_three_days_of_posts(), "../elsewhere")


@pytest.mark.parametrize("kind", [Table, DayTable])
@pytest.mark.parametrize("partitions", [[], ["event_date"]])
def test_incompatible_layout_is_not_treated_as_empty_table(
    spark, tmp_path, kind, partitions
):
    path = str(tmp_path / "plain")
    with_event_date(create_three_days_of_posts()).write.partitionBy(partitions).parquet(
        path
    )
    with pytest.raises(ValueError, match="another layout"):
        kind(spark, path, STORED_POST_SCHEMA)
    assert read_table(spark, path, STORED_POST_SCHEMA).count() == 3


def test_files_are_sorted_and_read_days_prunes_partitions(
    spark, table, tmp_path, dataset
):
    table.replace(stored_posts(spark, dataset("awkward")))
    for file in list_parquet_files(tmp_path):
        arrow_table = pq.ParquetFile(file).read()
        sort_keys = [("platform", "ascending"), ("user", "ascending")]
        assert arrow_table == arrow_table.sort_by(sort_keys, null_placement="at_start")
    input_files = table.read_days([JUNE_10]).inputFiles()
    assert input_files and all(
        "/event_date=2025-06-10/" in file for file in input_files
    )


def test_min_and_max_dates_are_valid_partitions(table):
    min_time, max_time = ((day - JUNE_10).days * DAY for day in (date.min, date.max))
    table.replace(posts(post(time=min_time), post(time=max_time)))
    assert column(table.read(), "event_date") == [date.min, date.max]


def test_replace_drops_old_partitions_and_preserves_reader_snapshots(table):
    table.replace(create_three_days_of_posts())
    snapshot_df = table.read()
    table.replace(posts(post(id="only")))
    assert column(table.read(), "id") == ["only"]
    assert column(snapshot_df, "id") == ["0", "1", "2"]


def test_expire_hides_partitions_without_deleting_files(spark, table, tmp_path):
    table.replace(create_three_days_of_posts())
    files_before = list_parquet_files(tmp_path)
    retained_df = maintenance.filter_by_retention(table.read(), JUNE_12, days=2)
    assert table.expire(JUNE_12, days=2) == [JUNE_10]
    assert table.expire(JUNE_12, days=2) == []
    assert (
        column(DayTable(spark, str(tmp_path)).read(), "id")
        == column(retained_df, "id")
        == ["1", "2"]
    )
    assert list_parquet_files(tmp_path) == files_before
    expired_path = tmp_path / f"event_date={JUNE_10}" / "version=0"
    assert list_superseded_folders(spark, str(tmp_path)) == [str(expired_path)]


def test_backfill_overwrites_only_its_date_range_including_empty_days(table, scorer):
    table.replace(create_three_days_of_posts())
    messages_df = messages(
        payload("outside"), *[payload("again", time=DAY)] * 2, payload(None)
    )
    for _ in range(2):
        maintenance.backfill_days(messages_df, scorer, table, JUNE_11, JUNE_12)
        assert column(table.read(), "id") == ["0", "again", "again"]
    with pytest.raises(ValueError, match="after the last"):
        maintenance.backfill_days(messages_df, scorer, table, JUNE_12, JUNE_11)


def test_consolidation_preserves_all_rows_and_columns(spark, table, tmp_path):
    wide_table = DayTable(spark, str(tmp_path), DELIVERED_POST_SCHEMA)
    wide_table.append(create_three_days_of_posts().withColumn("message_id", F.lit(1)))
    wide_table.append(posts(post(id="late")).withColumn("message_id", F.lit(2)))
    rows_before = rows(wide_table.read())
    assert table.consolidate() == [JUNE_10]
    assert table.consolidate() == []
    assert (
        rows(wide_table.read()) == rows_before
        and len(wide_table.read().inputFiles()) == 3
    )


@pytest.mark.parametrize("moment", ["staging", "move_to"])
def test_consolidation_preserves_concurrent_append(
    spark, table, tmp_path, monkeypatch, moment
):
    for prefix in "ab":
        table.append(create_three_days_of_posts(prefix))
    original_method = getattr(Folder, moment)

    def inject_concurrent_append(folder, *args):
        monkeypatch.setattr(Folder, moment, original_method)
        DayTable(spark, str(tmp_path)).append(posts(post(id="meanwhile")), "batch")
        return original_method(folder, *args)

    monkeypatch.setattr(Folder, moment, inject_concurrent_append)
    assert table.consolidate(JUNE_10, JUNE_10) == (
        [JUNE_10] if moment == "move_to" else []
    )
    table.append(posts(post(id="meanwhile")), "batch")
    assert column(table.read_days([JUNE_10]), "id") == ["a0", "b0", "meanwhile"]


def test_append_succeeds_when_concurrent_consolidation_commits_first(
    spark, table, tmp_path, monkeypatch
):
    for post_id in "ab":
        table.append(posts(post(id=post_id)))
    original_move = Folder.move_to

    def inject_concurrent_consolidation(folder, target):
        monkeypatch.setattr(Folder, "move_to", original_move)
        assert DayTable(spark, str(tmp_path)).consolidate() == [JUNE_10]
        return original_move(folder, target)

    monkeypatch.setattr(Folder, "move_to", inject_concurrent_consolidation)
    table.append(posts(post(id="c")))
    assert column(table.read(), "id") == ["a", "b", "c"]


def test_sql_reads_only_current_rows_of_catalog_table(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "it's here"), name="served")

    def query_ids(condition="true"):
        return spark.sql(f"SELECT id FROM served WHERE {condition}")

    for prefix in "ab":
        table.replace(create_three_days_of_posts(prefix))
    assert column(query_ids(), "id") == ["b0", "b1", "b2"]
    for _ in range(2):
        table.append(posts(post(id="c", time=DAY)), "batch")
        assert column(query_ids("event_date = '2025-06-11'"), "id") == ["b1", "c"]
        table.consolidate()
    files_before = list_parquet_files(tmp_path)
    table.expire(JUNE_12, days=2)
    assert (
        column(query_ids(), "id") == ["b1", "b2", "c"]
        and list_parquet_files(tmp_path) == files_before
    )
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(
        query_ids("event_date = '2025-06-12'")
    )
    with pytest.raises(ValueError, match="another table"):
        DayTable(spark, str(tmp_path / "other"), name="served")


def test_get_latest_versions_is_idempotent(spark, dataset):
    stored_df = stored_posts(spark, dataset("awkward"))
    latest_df = maintenance.get_latest_versions(stored_df)
    assert rows(maintenance.get_latest_versions(latest_df), *STORED_COLUMNS) == rows(
        latest_df, *STORED_COLUMNS
    )


def test_large_merge_table_appends_upserts_and_rewrites_periodically(spark, tmp_path):
    schema = "key INT, version INT"
    table = MergeTable.of_latest(spark, str(tmp_path), schema, ["key"], ["version"])
    table.REWRITE_BYTES = 1
    table.upsert(create_df([(key, 1) for key in range(1000)], schema))
    load_counts = []
    for batch_id in range(8):
        for _ in range(2):
            table.upsert(
                create_df([(None, -batch_id), (batch_id, 2)], schema),
                f"batch-{batch_id}",
            )
        load_counts.append(table.load_count())
        updated_versions = dict.fromkeys(range(batch_id + 1), 2) | {None: 0}
        assert_same_rows(
            rows(table.read()),
            (dict.fromkeys(range(1000), 1) | updated_versions).items(),
        )
    assert load_counts[:2] == [2, 3] and 1 in load_counts


def test_large_merge_table_rewrite_scans_each_row_once(spark, tmp_path, monkeypatch):
    schema = "key INT, version INT"
    table = MergeTable.of_latest(spark, str(tmp_path), schema, ["key"], ["version"])
    table.REWRITE_BYTES = 1
    original_write, plans = table._write, []

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(table, "_write", capture_plan_and_write)
    for batch_id in range(3):
        table.upsert(
            create_df([(500 * batch_id + key, batch_id) for key in range(1000)], schema)
        )
    assert len(plans) == 3 and not any("Join" in plan for plan in plans)
    assert plans[-1].count("FileScan") == 2 and plans[-1].count("Exchange") == 1
    assert table.load_count() == 1 and table.read().count() == 2000


def test_upsert_handles_nulls_duplicates_and_retries_on_append_and_rewrite(
    spark, tmp_path
):
    schema = "key STRING, version INT, text STRING"
    latest_by_key = {}
    load_counts = set()
    for batch_id, version in enumerate([None, 3, 1, 4, 2]):
        text = None if batch_id % 2 else "text"
        batch = [
            (key, version, text) for key in (None, "", "a", "a", f"new-{batch_id}")
        ]
        for row in batch:
            latest_by_key[row[0]] = max(
                latest_by_key.get(row[0], row), row, key=lambda r: r[1] or 0
            )
        for load_prefix, changes in [("full", batch), ("full", batch), ("empty", [])]:
            table = MergeTable.of_latest(
                spark, str(tmp_path), schema, ["key"], ["version"]
            )
            table.REWRITE_BYTES = 1
            table.upsert(create_df(changes, schema), f"{load_prefix}-{batch_id}")
            load_counts.add(table.load_count())
            assert set(rows(table.read())) == set(latest_by_key.values())
    assert load_counts == {1, 2} and table.read().count() == len(latest_by_key)


def test_empty_merge_table_does_not_evaluate_lookup_keys(spark, tmp_path):
    table = MergeTable.of_latest(
        spark, str(tmp_path), "key INT, version INT", ["key"], ["version"]
    )
    failing_keys_df = spark.range(1).select(
        F.raise_error("was read").cast("int").alias("key")
    )
    assert rows(table.read_matching(failing_keys_df), "key", "version") == []


def test_job_deletes_only_its_own_old_versions(spark, tmp_path):
    Table(spark, str(tmp_path), STORED_POST_SCHEMA).replace(
        create_three_days_of_posts()
    )
    table = Table(spark, str(tmp_path), STORED_POST_SCHEMA)
    table.KEPT_VERSIONS = 2
    for _ in range(4):
        table.replace(create_three_days_of_posts())
    assert {path.name for path in tmp_path.iterdir()} == {
        "version=0",
        "version=3",
        "version=4",
    }
    with pytest.raises(PermissionError, match="not made by this run"):
        (Folder(spark, str(tmp_path)) / "version=0").remove()


def test_consolidation_merges_batches_into_one_load_per_day(spark, dataset):
    daily_stats = consolidate_days(spark, dataset("awkward")).collect()
    assert (
        sum(day.rows_after for day in daily_stats)
        == stored_posts(spark, dataset("awkward")).count()
    )
    assert all(
        (day.rows_after, day.loads_after) == (day.rows_before, 1) for day in daily_stats
    )
    assert any(day.loads_before > 1 for day in daily_stats)
