"""Tests for message ingestion streams: starting offsets and failure recovery.

The malformed payloads are synthetic test data.
"""

import os
import random
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.operators.lexicon import MAX_INLINE_TERMS, Lexicon
from moodwire.operators.scoring import lexicon_scorer
from moodwire.plans.recovery import FailAfterWrite
from moodwire.sources.generator import GeneratedTopic
from moodwire.sources.replay import write_to_inbox
from moodwire.sources.tables import Connector, DayTable, Table, read_table
from moodwire.sources.transports import FolderTopic, Subscription, open_transport
from moodwire.streaming import ingest, latency, scoring, viewers
from moodwire.streaming.load_run import BATCH_METRICS_SCHEMA, run_load_test
from moodwire.streaming.runner import StreamSettings
from tests.awkward import DAY
from tests.support import (
    assert_same_rows,
    at,
    column,
    create_df,
    messages,
    payload,
    post,
    posts,
    rows,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def queue(spark, tmp_path):
    return Subscription(spark, str(tmp_path / "queue"))


@pytest.fixture
def table_of(spark, tmp_path):
    return lambda schema, table_cls=Table: table_cls(
        spark, str(tmp_path / "table"), schema
    )


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "quarantine"), schemas.QUARANTINED_MESSAGE_SCHEMA
    )


def send_to_topic(topic, first_offset, *values, partition=0):
    write_to_inbox(
        messages(*values, first_offset=first_offset, partition=partition), topic.path
    )


def enqueue(queue, *deliveries):
    records = [
        (message_id, at(second), value) for message_id, second, value in deliveries
    ]
    write_to_inbox(create_df(records, schemas.QUEUE_DELIVERY_SCHEMA), queue.address)


def assert_query_fails(query):
    with pytest.raises(StreamingQueryException, match="recovery drill"):
        query.awaitTermination()


def test_new_job_starts_at_latest_offset_and_resumes_without_data_loss(
    topic, scorer, table_of, drain
):
    table = table_of(schemas.SCORED_MESSAGE_SCHEMA)
    default_settings = StreamSettings(drain.checkpoint, drain=True)
    send_to_topic(topic, 0, payload("old"))
    scoring.score_to_table(topic, scorer, table, default_settings).awaitTermination()
    send_to_topic(topic, 7, payload("while down"))
    send_to_topic(topic, 0, payload("new partition"), partition=1)
    scoring.score_to_table(topic, scorer, table, default_settings).awaitTermination()
    assert column(table.read(), "id") == ["new partition", "while down"]


@pytest.mark.parametrize(
    ("start", "read"), [("earliest", ["a", "b", "c"]), ({0: 2}, ["c"])]
)
def test_starting_offsets_apply_only_to_first_run(
    topic, scorer, table_of, drain, start, read
):
    table = table_of(schemas.SCORED_MESSAGE_SCHEMA)
    send_to_topic(topic, 0, payload("a"))
    scoring.score_to_table(
        topic, scorer, table, replace(drain, start=start)
    ).awaitTermination()
    send_to_topic(topic, 1, payload("b"), payload("c"))
    scoring.score_to_table(
        topic, scorer, table, replace(drain, start="latest")
    ).awaitTermination()
    assert column(table.read(), "id") == read


def test_job_runs_until_stopped_and_sets_processed_at_per_batch(
    topic, scorer, table_of, drain
):
    table = table_of(schemas.SCORED_MESSAGE_SCHEMA)
    send_to_topic(topic, 0, payload("a"), payload("a"))
    settings = replace(drain, drain=False, interval="100 milliseconds")
    query = scoring.score_to_table(topic, scorer, table, settings)
    try:
        query.processAllAvailable()
        send_to_topic(topic, 2, payload("b"))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    (_, first_ts), (_, same_batch_ts), (_, next_batch_ts) = rows(
        table.read(), "id", "processed_at"
    )
    assert first_ts == same_batch_ts < next_batch_ts


def test_default_trigger_intervals_apply_and_session_conf_is_unchanged(
    spark, topic, scorer, table_of, tmp_path
):
    send_to_topic(topic, 0)
    original_conf = dict(spark.conf.getAll)
    main_settings = StreamSettings(str(tmp_path / "main"))
    dashboard_settings = StreamSettings(str(tmp_path / "dashboard"))
    for query, interval_ms in [
        (
            scoring.score_to_table(topic, scorer, Connector("noop"), main_settings),
            15_000,
        ),
        (
            viewers.live_dashboard(
                topic, table_of(viewers.DASHBOARD_SCHEMA), dashboard_settings
            ),
            30_000,
        ),
    ]:
        query.stop()
        assert query._jsq.streamingQuery().trigger().intervalMs() == interval_ms
    assert spark.conf.getAll == original_conf


def test_restart_replays_only_uncommitted_batch_and_preserves_processed_at(
    topic, scorer, table_of, drain
):
    table = table_of(schemas.SCORED_MESSAGE_SCHEMA)
    scored_batches = []

    def spy_scorer(batch_df):
        scored_batches.append(column(batch_df, "id"))
        return scorer(batch_df)

    send_to_topic(topic, 0, payload("recorded"))
    scoring.score_to_table(topic, spy_scorer, table, drain).awaitTermination()
    send_to_topic(topic, 1, payload("unrecorded"))
    assert_query_fails(
        scoring.score_to_table(topic, spy_scorer, FailAfterWrite(table), drain)
    )
    written_rows = rows(table.read())
    send_to_topic(topic, 2, payload("waiting"))
    for _ in range(2):
        scoring.score_to_table(topic, spy_scorer, table, drain).awaitTermination()
    assert scored_batches == [["recorded"], ["unrecorded"], ["unrecorded"], ["waiting"]]
    assert rows(table.read())[:-1] == written_rows and len(written_rows) == 2


def test_queries_with_separate_checkpoints_can_write_to_same_table(
    topic, scorer, table_of, drain
):
    table = table_of(schemas.SCORED_MESSAGE_SCHEMA)
    send_to_topic(topic, 0, payload())
    for settings in (drain, replace(drain, checkpoint=f"{drain.checkpoint}-2")):
        scoring.score_to_table(topic, scorer, table, settings).awaitTermination()
    assert table.read().count() == 2


@pytest.mark.parametrize("through_connector", [False, True])
def test_lexicon_too_large_to_inline_scores_stream_to_any_sink(
    spark, topic, lexicon, table_of, drain, tmp_path, through_connector
):
    padding_df = spark.range(MAX_INLINE_TERMS).selectExpr(
        "'pad' || id", "'valence'", "1D"
    )
    scorer = lexicon_scorer(Lexicon(lexicon.terms.union(padding_df)))
    path = str(tmp_path / "table")
    connector = Connector("parquet", {"path": path})
    table = table_of(schemas.SCORED_MESSAGE_SCHEMA)
    send_to_topic(
        topic,
        0,
        payload(text="good"),
        payload(text="good"),
        payload(text="pad49999"),
        None,
    )
    for _ in range(2):
        sink = connector if through_connector else table
        scoring.score_to_table(topic, scorer, sink, drain).awaitTermination()
    scores = column(
        read_table(spark, path, schemas.SCORED_MESSAGE_SCHEMA), "sentiment_score"
    )
    assert scores == [0.0, 0.25, 0.4588, 0.4588]


def test_restored_file_is_read_regardless_of_age(
    topic, scorer, table_of, drain, tmp_path
):
    table = table_of(schemas.SCORED_MESSAGE_SCHEMA)
    send_to_topic(topic, 0, payload("new"))
    messages(payload("restored"), first_offset=1).coalesce(1).write.parquet(
        f"{tmp_path}/backup"
    )
    [file] = (tmp_path / "backup").glob("*.parquet")
    os.utime(file, (0, time.time() - 400 * DAY))
    settings = replace(drain, drain=False, interval="100 milliseconds")
    query = scoring.score_to_table(topic, scorer, table, settings)
    try:
        query.processAllAvailable()
        os.link(file, f"{topic.path}/restored.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(table.read(), "id") == ["new", "restored"]


def test_connector_receives_only_valid_posts_without_duplicates_on_restart(
    spark, topic, scorer, drain, tmp_path
):
    target = Connector("orc", {"path": str(tmp_path / "posts"), "compression": "zlib"})
    rejects = Connector("parquet", {"path": str(tmp_path / "rejects")})

    def failing_scorer(df):
        return df.withColumn(
            "sentiment_score", F.raise_error("recovery drill").cast("double")
        )

    send_to_topic(topic, 0, payload("a", user=""), b"junk")
    assert_query_fails(
        ingest.ingest_to_connector(topic, failing_scorer, target, rejects, drain)
    )
    for offset, payloads in [
        (2, []),
        (2, [payload("b"), payload("c", text=None)]),
        (4, []),
    ]:
        send_to_topic(topic, offset, *payloads)
        ingest.ingest_to_connector(
            topic, scorer, target, rejects, drain
        ).awaitTermination()
    assert target.read(spark).dtypes == posts().dtypes
    assert rows(target.read(spark), "id", "user") == [("a", ""), ("b", "ann")]
    assert column(rejects.read(spark), "missing_fields") == [
        "id,user,text,timestamp",
        "text",
    ]
    assert all(file.endswith(".zlib.orc") for file in target.read(spark).inputFiles())


@pytest.mark.parametrize("count", [0, 1000])
def test_load_run_stores_each_post_once_and_records_batch_metrics(
    spark, scorer, tmp_path, count
):
    sequence_df = spark.range(2 * count).selectExpr("id DIV 2 AS seq")
    [summary] = run_load_test(sequence_df, 7, scorer, str(tmp_path)).collect()
    assert summary[:5] == (count, count, 0, 0, 0)
    if count:
        metrics_df = read_table(spark, f"{tmp_path}/batches", BATCH_METRICS_SCHEMA)
        assert summary.batches >= 2 and sum(column(metrics_df, "messages")) == count
        assert 0 < summary.batches * summary.mean_batch_s <= summary.elapsed_s
        assert summary.peak_rows_per_s >= count / summary.elapsed_s


def test_batch_retry_is_idempotent_for_table_and_quarantine(
    topic, scorer, table_of, quarantine, drain
):
    table = table_of(schemas.STORED_POST_SCHEMA, DayTable)
    send_to_topic(
        topic, 0, payload("a"), payload("a"), payload("b", time=-9 * DAY), b"junk"
    )
    assert_query_fails(
        ingest.ingest_validated(topic, scorer, FailAfterWrite(table), quarantine, drain)
    )
    ingest.ingest_validated(topic, scorer, table, quarantine, drain).awaitTermination()
    assert column(table.read(), "id") == ["a", "a", "b"]
    assert rows(quarantine.read(), "topic_offset", "value") == [(3, b"junk")]


def test_redeliveries_are_deduplicated_across_restarts(
    queue, scorer, table_of, quarantine, drain
):
    table = table_of(schemas.DELIVERED_POST_SCHEMA, DayTable)
    valid = (1, 0, payload())
    malformed = (2, 0, b"junk")
    enqueue(queue, *[valid, malformed] * 8)
    assert_query_fails(
        ingest.ingest_validated(queue, scorer, FailAfterWrite(table), quarantine, drain)
    )
    for deliveries in ([(3, 99 * DAY, payload())], [valid, malformed], []):
        enqueue(queue, *deliveries)
        ingest.ingest_validated(
            queue, scorer, table, quarantine, drain
        ).awaitTermination()
    assert column(table.read(), "message_id") == [1, 3]
    assert column(quarantine.read(), "message_id") == [2]


def test_subscription_reads_from_any_connector(
    spark, scorer, table_of, quarantine, drain
):
    options = {
        "rowsPerBatch": "6",
        "column.message_id": "value div 2",
        "column.published_at": "timestamp",
        "column.value": f"'{payload().decode()}'",
    }
    source = open_transport(spark, "queue+rate-micro-batch:posts", options)
    table = table_of(schemas.DELIVERED_POST_SCHEMA, DayTable)
    ingest.ingest_validated(source, scorer, table, quarantine, drain).awaitTermination()
    assert column(table.read(), "message_id") == [0, 1, 2]


def test_ingests_generated_posts(spark, scorer, table_of, quarantine, drain):
    source = GeneratedTopic(spark, 7, 20)
    table = table_of(schemas.STORED_POST_SCHEMA)
    for _ in range(2):
        ingest.ingest_validated(
            source, scorer, table, quarantine, drain
        ).awaitTermination()
    assert len(set(column(table.read(), "id"))) == 40 and quarantine.read().count() == 0


def test_replay_is_idempotent_after_checkpoint_loss(
    spark, topic, scorer, table_of, quarantine, drain
):
    table = table_of(schemas.STORED_POST_SCHEMA, DayTable)
    table.replace(posts(*[post("a", text="good", score=0.9)] * 2))
    send_to_topic(
        topic,
        0,
        payload("a"),
        payload("a", text="edit"),
        payload("a", text="edit"),
        b"junk",
    )
    rate_limited_topic = FolderTopic(spark, topic.path, {"maxFilesPerTrigger": "2"})
    for attempt in range(2):
        settings = StreamSettings(f"{drain.checkpoint}-{attempt}", drain=True)
        query = ingest.replay_missing(
            rate_limited_topic, scorer, table, quarantine, settings
        )
        query.awaitTermination()
        assert rows(table.read(), "text", "sentiment_score") == [
            ("edit", 0),
            *[("good", 0.9)] * 2,
        ]
        assert quarantine.read().count() == 1


def test_upsert_never_overwrites_newer_message_with_older(
    spark, topic, queue, scorer, quarantine, drain, tmp_path
):
    table = ingest.open_current_posts_table(spark, str(tmp_path / "current"))

    def run_upsert():
        query = ingest.upsert_current_posts(
            [topic, queue], scorer, table, quarantine, drain
        )
        query.awaitTermination()
        return rows(table.read(), "id", "text", "platform")

    send_to_topic(
        topic,
        10,
        payload("a", text="newest"),
        payload("b", text="first", platform="chat"),
    )
    enqueue(queue, (1, 10, payload("a", text="tied, but from the queue")))
    assert run_upsert() == [("a", "newest", None), ("b", "first", "chat")]
    send_to_topic(topic, 0, payload("a", text="older"), partition=1)
    enqueue(queue, (2, 50, payload("b", text="edited")))
    assert run_upsert() == [("a", "newest", None), ("b", "edited", None)]


def test_deduplication_state_survives_failure(topic, table_of, drain):
    table = table_of(schemas.BASE_POST_SCHEMA)
    send_to_topic(topic, 0, payload(), payload())
    assert_query_fails(ingest.deduplicate_posts(topic, FailAfterWrite(table), drain))
    equivalent_payload = payload(
        timestamp=None, created_at="2025-06-10 00:00:00", platform=None
    )
    later_payload = payload(timestamp=None, created_at="2025-06-10 00:00:00.000001")
    send_to_topic(
        topic, 0, equivalent_payload, later_payload, payload(platform=""), partition=1
    )
    ingest.deduplicate_posts(topic, table, drain).awaitTermination()
    assert table.read().count() == 3


def test_deduplication_keeps_one_state_row_per_key_in_one_operator(
    topic, table_of, drain
):
    table = table_of(schemas.BASE_POST_SCHEMA)
    send_to_topic(topic, 0, *[payload("flood")] * 500, payload("other"))
    query = ingest.deduplicate_posts(topic, table, replace(drain, state_partitions=4))
    query.awaitTermination()
    assert column(table.read(), "id") == ["flood", "other"]
    assert [op.numRowsUpdated for op in query.lastProgress.stateOperators] == [2]


def test_dashboard_totals_survive_restart(topic, table_of, drain):
    table = table_of(viewers.DASHBOARD_SCHEMA)
    for offset, scores in [(0, [0.5, None]), (2, [1, -0.5])]:
        send_to_topic(
            topic, offset, *(payload(sentiment_score=score) for score in scores)
        )
        viewers.live_dashboard(topic, table, drain).awaitTermination()
    assert rows(table.read()) == [
        ("negative", 1, -0.5, 0.25, 4, 0.25),
        ("neutral", 1, 0.0, 0.25, 4, 0.25),
        ("positive", 2, 1.5, 0.5, 4, 0.25),
    ]


@pytest.mark.parametrize("max_delay", [None, "1 hour"])
def test_latency_join_matches_output_that_arrives_before_input(
    spark, topic, table_of, drain, tmp_path, max_delay
):
    scored_topic = FolderTopic(spark, str(tmp_path / "scored"))
    table = table_of(latency.MATCHED_PAIR)
    for second in (3299, 3300, 3900, 3901):
        send_to_topic(scored_topic, second, payload("a"))
    for second, post_id in [(0, "other"), (3300, "a")]:
        send_to_topic(topic, second, payload(post_id))
        latency.end_to_end_latency(
            topic, scored_topic, table, drain, max_delay
        ).awaitTermination()
    assert rows(table.read(), "out_offset", "latency_s") == [(3300, 0.0), (3900, 600.0)]


@pytest.mark.parametrize(("max_delay", "pairs"), [(None, 1), ("1 hour", 0)])
def test_latency_join_evicts_state_only_when_max_delay_is_set(
    spark, topic, table_of, drain, tmp_path, max_delay, pairs
):
    scored_topic = FolderTopic(spark, str(tmp_path / "scored"))
    table = table_of(latency.MATCHED_PAIR)
    send_to_topic(topic, 0, payload("a"))
    send_to_topic(topic, DAY, payload("b"))
    for second, post_id in [(DAY, "c"), (5, "a")]:
        send_to_topic(scored_topic, second, payload(post_id))
        latency.end_to_end_latency(
            topic, scored_topic, table, drain, max_delay
        ).awaitTermination()
    assert table.read().count() == pairs


def test_latency_join_spreads_hot_key_across_tasks_and_skips_out_of_range_pairs(
    spark, topic, table_of, drain, tmp_path
):
    scored_topic = FolderTopic(spark, str(tmp_path / "scored"))
    table = table_of(latency.MATCHED_PAIR)

    def send_duplicates(target, first_offset, count, second):
        duplicates = [
            (0, first_offset + n, at(second), payload("hot")) for n in range(count)
        ]
        write_to_inbox(create_df(duplicates, schemas.TOPIC_MESSAGE_SCHEMA), target.path)

    send_duplicates(topic, 0, 4000, 0)
    send_duplicates(scored_topic, 0, 4000, 700)
    send_duplicates(scored_topic, 4000, 20, 5)
    settings = replace(drain, state_partitions=4)
    latency.end_to_end_latency(topic, scored_topic, table, settings).awaitTermination()
    rows_per_task = column(table.read().groupBy(F.input_file_name()).count(), "count")
    assert sum(rows_per_task) == 80_000 and len(rows_per_task) > 1


def test_latency_join_replicates_unskewed_input_only_to_matching_salt_bucket(
    spark, topic, table_of, drain, tmp_path
):
    scored_topic = FolderTopic(spark, str(tmp_path / "scored"))
    table = table_of(latency.MATCHED_PAIR)
    payloads = [payload(f"post-{i}") for i in range(100)]
    send_to_topic(topic, 0, *payloads)
    send_to_topic(scored_topic, 5, *payloads)
    query = latency.end_to_end_latency(topic, scored_topic, table, drain)
    query.awaitTermination()
    assert column(table.read(), "latency_s") == [5.0] * 100
    assert [source.numInputRows for source in query.lastProgress.sources] == [100, 100]
    assert sum(op.numRowsUpdated for op in query.lastProgress.stateOperators) == 600


def test_latency_join_emits_all_pairs_with_duplicate_malformed_and_out_of_order_messages(
    spark, topic, table_of, drain, tmp_path
):
    scored_topic = FolderTopic(spark, str(tmp_path / "scored"))
    table = table_of(latency.MATCHED_PAIR)
    rng = random.Random(7)
    boundaries = [
        0,
        0.000001,
        59.999999,
        60,
        599.999999,
        600,
        600.000001,
        659.999999,
        660,
        1200,
    ]
    times = [
        None,
        *(at(epoch + second) for epoch in (0, -2_400_000_000) for second in boundaries),
    ]
    id_by_payload = {payload(post_id): post_id for post_id in ("a", "A", "", None)} | {
        b"{": None,
        None: None,
    }
    payloads = [*id_by_payload, *[payload("a")] * 6]
    inputs, outputs = [], []
    for _ in range(3):
        for target, sent_records in [(topic, inputs), (scored_topic, outputs)]:
            positions = [(0, len(sent_records) + i) for i in range(40)] + [
                (None, None)
            ] * 5
            batch = [
                (*position, rng.choice(times), rng.choice(payloads))
                for position in positions
            ]
            batch += batch[:5]
            write_to_inbox(create_df(batch, schemas.TOPIC_MESSAGE_SCHEMA), target.path)
            sent_records += batch
        latency.end_to_end_latency(topic, scored_topic, table, drain).awaitTermination()
    expected = [
        (in_offset, out_offset, id_by_payload[in_value], latency_s)
        for _, in_offset, in_at, in_value in inputs
        for _, out_offset, out_at, out_value in outputs
        if id_by_payload[in_value] and in_value == out_value and in_at and out_at
        if 0 <= (latency_s := (out_at - in_at).total_seconds()) <= 600
    ]
    assert_same_rows(
        rows(table.read(), "in_offset", "out_offset", "id", "latency_s"), expected
    )


def test_latency_join_with_short_max_delay_emits_no_duplicates_and_evicts_expired_state(
    spark, topic, table_of, drain, tmp_path
):
    scored_topic = FolderTopic(spark, str(tmp_path / "scored"))
    table = table_of(latency.MATCHED_PAIR)
    state_row_deltas = []
    for second, post_id in [(0, "a"), (30, "b"), (55, "a"), (DAY, "c")]:
        send_to_topic(topic, second, payload(post_id))
        send_to_topic(scored_topic, second + 1, payload(post_id))
        query = latency.end_to_end_latency(
            topic, scored_topic, table, drain, "1 second"
        )
        query.awaitTermination()
        state_ops = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        state_row_deltas.append(
            sum(op.numRowsUpdated - op.numRowsRemoved for op in state_ops)
        )
    pairs = rows(table.read(), "in_offset", "out_offset")
    assert pairs == [(0, 1), (0, 56), (30, 31), (55, 56), (DAY, DAY + 1)]
    assert sum(state_row_deltas) == state_row_deltas[0]
