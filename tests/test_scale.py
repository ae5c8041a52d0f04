"""Tests for the query plan properties that determine scalability on a large cluster."""

import random
import re
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.operators import joins, ordered
from moodwire.operators.scoring import score_with
from moodwire.operators.validation import parse_valid_posts
from moodwire.plans.catalog import QUERIES
from moodwire.sources import tables
from moodwire.sources.datasets import Dataset
from moodwire.sources.tables import DayTable
from moodwire.workspace import truncate_lineage, get_shared_folder
from tests.awkward import DAY
from tests.support import assert_same_rows, create_df, get_physical_plan, rows


@pytest.fixture
def data(spark, dataset):
    return Dataset(spark, dataset("awkward"))


@pytest.fixture
def plan_of(spark, dataset):
    return lambda name: get_physical_plan(QUERIES[name](spark, dataset("awkward")))


def test_parsing_and_scoring_avoid_shuffles_python_udfs_and_reparsing(data, scorer):
    plan = get_physical_plan(
        scorer(parse_valid_posts(data.table("raw_messages"))).filter(
            "platform = 'chat'"
        )
    )
    assert not re.search("Exchange|Join|Python", plan)
    # One typed parse, plus two in the fallback branch that only runs for ambiguous payloads.
    assert plan.count("from_json") == 3
    assert len(re.findall(r"CASE WHEN .*from_json.*from_json.* ELSE ", plan)) == 1


def test_filter_does_not_evaluate_custom_scorer_twice(data):
    scored_df = score_with(data.table("stored_posts"), lambda: len).filter(
        "sentiment_score > 3"
    )
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_daily_summary_pushes_down_filter_and_prunes_text_column(plan_of):
    plan = plan_of("daily_summary")
    assert "GreaterThanOrEqual(timestamp" in plan and "text:string" not in plan


def test_latest_lag_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("latest_lag")


@pytest.mark.parametrize(
    ("limit", "operator"), [(10**6, "BroadcastHashJoin"), (0, "Union")]
)
def test_lookup_is_broadcast_only_below_threshold(monkeypatch, limit, operator):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    keys = [1] * 50 + [None] * 20 + [2, 3, 3]
    lookup_df = create_df([(1, "one"), (2, "two"), (4, "four")], "key INT, name STRING")
    joined_df = joins.join_lookup(
        create_df([(key,) for key in keys], "key INT"), lookup_df, ["key"], "left"
    )
    assert (
        re.search("Union|BroadcastHashJoin", get_physical_plan(joined_df))[0]
        == operator
    )
    assert_same_rows(
        rows(joined_df), [(key, {1: "one", 2: "two"}.get(key)) for key in keys]
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_keeps_hot_key_spread_across_partitions(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    join_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(hot_key)
    skewed_df = spark.range(8000, numPartitions=8).select(join_key.alias("key"))
    lookup_df = spark.range(100).toDF("key").hint("merge")
    joined_df = joins.join_skewed(
        skewed_df, lookup_df, joins.find_hot_keys(skewed_df, ["key"]), "left"
    )
    partition_sizes = dict(
        rows(joined_df.groupBy(F.spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 1000


def test_broadcast_size_includes_nested_values(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)
    schema = "key INT, entry STRUCT<name: STRING>"
    assert joins.fits_broadcast(create_df([(1, {"name": "x"}), (2, None)], schema))
    assert not joins.fits_broadcast(create_df([(1, {"name": "x" * 500})], schema))


def test_append_splits_skewed_day_and_writes_one_file_per_small_day(
    spark, data, tmp_path
):
    sample_post = data.table("stored_posts").head().asDict()
    copies_df = spark.range(90_000, numPartitions=16).withColumns(
        {name: F.lit(value) for name, value in sample_post.items() if name != "id"}
    )
    day = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20 + 1)
    table = DayTable(spark, str(tmp_path))
    skewed_df = copies_df.withColumns(
        {"timestamp": F.timestamp_seconds(day * DAY), "id": F.lit("p")}
    )
    # Duplicate rows compress so well that AQE would otherwise coalesce them into one small task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.append(skewed_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows_per_file = (
        table.read()
        .groupBy(F.unix_date("event_date"), F.input_file_name())
        .count()
        .collect()
    )
    assert sum(count for _, _, count in rows_per_file) == 90_000
    assert sorted(
        epoch_day for epoch_day, _, _ in rows_per_file if epoch_day > 0
    ) == list(range(1, 21))
    assert (
        max(count for epoch_day, _, count in rows_per_file if epoch_day == 0) < 20_000
    )


def test_large_partition_is_split_by_size_without_salting(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BUSY_DAY_SHARE", 1)
    sample_post = data.table("stored_posts").head().asDict()
    copies_df = spark.range(40_000, numPartitions=4).withColumns(
        {name: F.lit(value) for name, value in sample_post.items()}
    )
    table = DayTable(spark, str(tmp_path))
    # Materialize first, or constant folding would leave Spark nothing to shuffle.
    copies_df = truncate_lineage(copies_df)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        table.append(copies_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(table.read().inputFiles()) == 4 and table.read().count() == 40_000


def test_running_and_trailing_sums_cross_block_boundaries():
    rng = random.Random(2)
    series = [
        (pos, rng.randrange(9)) for pos in sorted(rng.sample(range(-200, 200), 120))
    ]
    series_df = create_df(series, "at BIGINT, value BIGINT")
    trailing_df = ordered.with_trailing_sums(series_df, [], "at", 7, recent="value")
    aggregates = {"before": ordered.total("value"), "previous": ordered.greatest("at")}
    result_df = ordered.with_preceding_aggregates(
        trailing_df, [], "block", ["at"], **aggregates
    )
    positions, values = zip(*series, strict=True)
    trailing_sums = [
        sum(value for other, value in series if pos - 7 <= other < pos)
        for pos in positions
    ]
    expected = zip(
        positions,
        trailing_sums,
        accumulate([0, *values]),
        [None, *positions],
        strict=False,
    )
    assert rows(result_df, "at", "recent", "before", "previous") == list(expected)


def test_range_blocks_split_hot_key(spark):
    # Use enough rows that Spark does not coalesce the blocks as small partitions.
    skewed_df = spark.range(4_000_000).withColumn(
        "key", F.greatest(F.col("id"), F.lit(3_000_000))
    )
    block_sizes_df = (
        ordered.assign_range_blocks(skewed_df, ["key", "id"], "block")
        .groupBy("block")
        .count()
    )
    assert max(dict(rows(block_sizes_df)).values()) < 1_600_000


def test_percentiles_are_exact_across_blocks():
    rng = random.Random(4)
    values = [rng.choice([3, rng.randrange(-(10**5), 10**5)]) for _ in range(999)]
    histogram_df = (
        create_df([(value,) for value in values], "value BIGINT")
        .groupBy("value")
        .count()
    )
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.95, "most": 1.0}
    result_df = ordered.compute_exact_percentiles(
        histogram_df, [], "value", "count", **quantiles
    )
    assert list(result_df.head()) == pytest.approx(
        np.quantile(values, list(quantiles.values()))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
