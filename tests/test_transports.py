"""Tests for topics, subscriptions and the load generator."""

import json
import re
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from moodwire.operators.offsets import offset_gaps
from moodwire.operators.validation import parse_valid_posts
from moodwire.plans import messages
from moodwire.plans.run import RunContext
from moodwire.sources import transports
from moodwire.sources.datasets import Dataset
from moodwire.sources.generator import to_topic_messages, generate_posts
from moodwire.sources.replay import split_by_arrival
from moodwire.sources.transports import FolderTopic, from_kafka_records, open_transport
from tests.support import at, column, create_df, post, posts, rows


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_transport(
        spark, "kafka://a:9092,b:9092/posts", {"maxOffsetsPerTrigger": "5"}
    )
    assert topic.reader_options("latest") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "posts",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }
    starting_offsets = topic.reader_options({0: 2**33, 1: 0})["startingOffsets"]
    assert json.loads(starting_offsets) == {"posts": {"0": 2**33, "1": 0}}
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        open_transport(spark, "kafka://a:9092")


def test_kafka_reader_limits_offsets_per_trigger_by_default(spark):
    options = open_transport(spark, "kafka://a:9092/posts").reader_options("earliest")
    assert (
        int(options["maxOffsetsPerTrigger"])
        == 500_000 * spark.sparkContext.defaultParallelism
    )


def test_replay_batch_count_scales_with_table_size(spark, dataset, monkeypatch):
    context = RunContext(spark, dataset("sample"))
    assert context.feed("stored_posts", "processed_at").spans == 3
    bytes_per_core = context.data.size("stored_posts") // (
        10 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(transports, "BATCH_BYTES_PER_CORE", bytes_per_core)
    assert context.feed("stored_posts", "processed_at").spans == 13


def test_kafka_records_map_to_common_envelope_schema():
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    records_df = create_df([(None, b"{}", 3, 9, at(1))], schema)
    assert rows(from_kafka_records(records_df)) == [("topic", 3, 9, None, at(1), b"{}")]


def test_url_scheme_selects_topic_or_subscription(spark):
    assert open_transport(spark, "queue:/landing").redelivers
    assert not open_transport(spark, "hdfs://name/queue:x").redelivers


def test_folder_topic_assigns_unique_offsets_and_ignores_duplicate_loads(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path))
    for load_id in ("a", "b", "b"):
        topic.append(
            spark.range(6, numPartitions=2).select(F.lit(load_id).alias("value")),
            load_id,
        )
    partition_records = rows(
        topic.read().filter("topic_partition = 1"), "topic_offset", "value"
    )
    assert partition_records == list(enumerate([b"a"] * 3 + [b"b"] * 3))
    FolderTopic(spark, str(tmp_path)).append(topic.read())
    topic.append(topic.read())
    assert len(set(rows(topic.read(), "topic_partition", "topic_offset"))) == 48
    assert rows(offset_gaps(topic.read())) == []


@pytest.mark.parametrize("batches", [1, 3, 9])
def test_replay_preserves_rows_and_order_without_splitting_equal_timestamps(batches):
    stored_df = posts(
        *(post(processed=second) for second in [5, 1, 1, 1, 1, 2, 3, 3, 4])
    )
    batch_dfs = split_by_arrival(stored_df, "processed_at", batches)
    times_by_batch = [column(batch_df, "processed_at") for batch_df in batch_dfs]
    assert len(batch_dfs) == batches
    assert sum(times_by_batch, []) == column(stored_df, "processed_at")
    assert sum(len(set(times)) for times in times_by_batch) == 5


def test_generated_posts_are_varied_and_well_formed(spark):
    generated_rows = rows(generate_posts(spark.range(-500, 500).toDF("seq"), seed=7))
    _, ids, texts, times, users, languages = zip(*generated_rows, strict=True)
    assert len(set(ids)) == 1000 and all(
        str(uuid.UUID(post_id, version=4)) == post_id for post_id in ids
    )
    assert len(set(texts)) > 900 and all(1 <= len(text) <= 200 for text in texts)
    assert len(set(users)) > 900 and all(
        re.fullmatch("[a-z0-9]+", user) for user in users
    )
    months = {
        datetime.strptime(time, "%Y-%m-%d %H:%M:%S").timetuple()[:2] for time in times
    }
    assert months == {(2025, month) for month in range(1, 13)}
    assert set(languages) == {"en"} and set(map(len, times)) == {19}


def test_generated_posts_are_valid_and_depend_only_on_seed_and_seq(spark):
    def generate(seed, num_partitions):
        return generate_posts(
            spark.range(50, numPartitions=num_partitions).toDF("seq"), seed
        )

    assert rows(generate(7, 1)) == rows(generate(7, 3))
    assert not set(column(generate(7, 1), "id")) & set(column(generate(8, 1), "id"))
    parsed_df = parse_valid_posts(to_topic_messages(generate(7, 2)))
    assert rows(parsed_df, "id", "text") == rows(generate(7, 2), "id", "text")


def test_duplicate_event_ids_generate_one_post(spark, dataset):
    event_ids = column(Dataset(spark, dataset("awkward")).table("events"), "event_id")
    assert column(messages.generate_posts(spark, dataset("awkward")), "seq") == sorted(
        set(event_ids)
    )
