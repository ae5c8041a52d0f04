"""Queries for recovery after a failure, consumer migration or checkpoint loss, and delivery audits."""

from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import maintenance, offsets, quality
from moodwire.operators.validation import check_messages, filter_rejected
from moodwire.plans import sql
from moodwire.plans.run import RunContext
from moodwire.schemas import (
    PARTITION_OFFSET_COLUMNS,
    POST_COLUMNS,
    TRACED_MESSAGE_SCHEMA,
)
from moodwire.sources.datasets import Dataset
from moodwire.sources.replay import write_to_inbox, split_by_arrival
from moodwire.sources.tables import Appendable
from moodwire.sources.transports import FolderTopic
from moodwire.streaming import ingest, scoring


class FailAfterWrite:
    """A sink for recovery drills. It writes a batch and then fails, at the worst moment."""

    def __init__(self, sink: Appendable):
        self._sink = sink
        self.has_failed = False

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Write the rows, then raise before the stream can commit the batch."""
        self._sink.append(rows, load)
        self.has_failed = True
        raise RuntimeError("recovery drill: stopping between a write and its commit")


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: the main job fails after a write, more input arrives, and it restarts.

    The table must end with one row per message, also after a last restart with nothing to do.
    """
    ctx = RunContext(spark, data_dir)
    topic = FolderTopic(spark, ctx.path("topic"))
    table = ctx.table("results", TRACED_MESSAGE_SCHEMA)
    first_batch, second_batch = split_by_arrival(
        ctx.data.spread_table("raw_messages"), "published_at", batches=2
    )

    def run_stream(sink: Appendable) -> None:
        scoring.score_to_table(
            topic, ctx.scorer, sink, ctx.drain(), traced=True
        ).awaitTermination()

    write_to_inbox(first_batch, topic.path)
    failing_sink = FailAfterWrite(table)
    try:
        run_stream(failing_sink)
    except StreamingQueryException:
        if not failing_sink.has_failed:
            raise
    write_to_inbox(second_batch, topic.path)
    run_stream(table)
    run_stream(table)
    return table.read().drop("platform", "timestamp")


# Omits `processed_at`, which is the wall-clock time of the run.
RESUME_AFTER_STOP_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}, {sql.MESSAGE_SCORES_SQL}
    SELECT topic_partition, topic_offset, id, "user", text, score AS sentiment_score
    FROM parsed {sql.JOIN_SCORES_SQL}
"""


def start_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    group: str = "scoring",
    at: datetime = datetime(2025, 6, 12, tzinfo=UTC),
) -> DataFrame:
    """Score the topic starting from a stopped consumer group's committed offsets."""
    ctx = RunContext(spark, data_dir)
    topic = ctx.data.topic("raw_messages")
    commits = ctx.data.table("offset_commits")
    table = ctx.table("results", scoring.TAKEOVER_MESSAGE_SCHEMA)
    scoring.take_over(
        topic, commits, group, at, ctx.scorer, table, ctx.drain()
    ).awaitTermination()
    return table.read().select(
        *PARTITION_OFFSET_COLUMNS, "resumed", "id", "sentiment_score"
    )


START_FROM_COMMITTED_OFFSETS_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}, {sql.MESSAGE_SCORES_SQL},
    commits AS (
        SELECT topic_partition, next_offset FROM offset_commits
        WHERE consumer_group = 'scoring'
          AND epoch_us(committed_at) < epoch_us(TIMESTAMP '2025-06-12')
        QUALIFY row_number() OVER (
            PARTITION BY topic_partition ORDER BY committed_at DESC, next_offset DESC) = 1),
    ends AS (
        SELECT topic_partition, max(topic_offset) + 1 AS end_offset FROM parsed
        WHERE published_at < TIMESTAMP '2025-06-12' GROUP BY ALL)
    SELECT topic_partition, topic_offset, next_offset IS NOT NULL AS resumed, id,
           score AS sentiment_score
    FROM parsed LEFT JOIN commits USING (topic_partition) LEFT JOIN ends USING (topic_partition)
    {sql.JOIN_SCORES_SQL}
    WHERE topic_offset >= coalesce(next_offset, end_offset, topic_offset)
"""


def replay_after_checkpoint_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic into a copy of the stored table, flagging new rows as ``inserted``."""
    ctx = RunContext(spark, data_dir)
    topic = ctx.data.topic("raw_messages")
    table = ctx.warehouse()
    table.append(ctx.data.table("stored_posts"), load="history")
    query = ingest.replay_missing(
        topic, ctx.scorer, table, ctx.quarantine(), ctx.drain()
    )
    query.awaitTermination()
    inserted = (F.col("load") != "history").alias("inserted")
    return table.read(with_load=True).select(*POST_COLUMNS, "sentiment_score", inserted)


REPLAY_AFTER_CHECKPOINT_LOSS_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}, {sql.MESSAGE_SCORES_SQL}, {sql.STORED_POSTS_SQL},
    missing AS (SELECT {sql.POST_SQL} FROM valid EXCEPT SELECT {sql.POST_SQL} FROM posts)
    SELECT {sql.POST_SQL}, sentiment_score, false AS inserted FROM posts
    UNION ALL SELECT {sql.POST_SQL}, score, true FROM missing {sql.JOIN_SCORES_SQL}
"""


def recover_quarantined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined messages with recoverable format errors, and score the resulting posts."""
    ctx = RunContext(spark, data_dir)
    quarantine = ctx.quarantine()
    table = ctx.warehouse(maintenance.RECOVERED_POST_SCHEMA)
    quarantine.append(
        filter_rejected(check_messages(ctx.data.topic("raw_messages").read()))
    )
    maintenance.reprocess_quarantine(quarantine.read(), ctx.scorer, table)
    return table.read().select(
        *PARTITION_OFFSET_COLUMNS, *POST_COLUMNS, "sentiment_score", "repairs"
    )


# Repairs each payload's text and parses it again.
RECOVER_QUARANTINED_POSTS_SQL = f"""
    WITH unwrapped AS (
        SELECT topic_partition, topic_offset, published_at, payload AS sent,
               CASE WHEN try(json_type(payload)) = 'VARCHAR' THEN try(payload ->> '$')
                    WHEN try(json_array_length(payload)) = 1 THEN try(payload ->> 0)
                    ELSE payload END AS opened
        FROM (WITH {sql.PARSED_TOPIC_SQL} SELECT * FROM parsed WHERE missing_fields <> '')),
    messages AS (
        SELECT *, encode(list_reduce(
                      [opened, 'id', 'user', 'text', 'platform', 'timestamp', 'created_at'],
                      lambda json, key: replace(json, '"' || upper(key) || '":', '"' || key || '":')
                  )) AS value
        FROM unwrapped),
    {sql.PARSED_MESSAGES_SQL}, {sql.MESSAGE_SCORES_SQL},
    retimed AS (
        SELECT *, if(millis >= 0 AND millis < 253402300800000000,
                     epoch_ms(floor(millis / 1000)::BIGINT), NULL) AS finer
        FROM parsed WHERE missing_fields IN ('', 'timestamp'))
    SELECT topic_partition, topic_offset, id, "user", text, platform,
           coalesce(retimed."timestamp", finer, published_at) AS "timestamp",
           score AS sentiment_score,
           concat_ws(',', if(opened <> sent, 'unwrapped', NULL),
                     if(payload <> opened, 'capitals', NULL),
                     CASE WHEN missing_fields = '' THEN NULL
                          WHEN finer IS NULL THEN 'publication_time' ELSE 'microseconds' END)
               AS repairs
    FROM retimed {sql.JOIN_SCORES_SQL}
"""


def reconcile_topic_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit exactly-once delivery by identifying lost, duplicated and pending posts."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_topic_and_table(
        dataset.table("raw_messages"), dataset.table("stored_posts")
    )


RECONCILE_TOPIC_AND_TABLE_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL}, {sql.STORED_POSTS_SQL},
    counts AS (
        SELECT id, count(*) AS messages,
               count(*) FILTER (published_at < (SELECT max(processed_at) FROM posts)) AS due,
               (SELECT count(*) FROM posts WHERE posts.id = valid.id) AS stored_rows
        FROM valid GROUP BY id)
    SELECT *, CASE WHEN stored_rows > messages THEN 'surplus'
                   WHEN stored_rows = messages THEN 'complete'
                   WHEN stored_rows = 0 AND due <> 0 THEN 'lost'
                   WHEN stored_rows < due THEN 'short' ELSE 'pending' END AS status
    FROM counts
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition at every commit."""
    dataset = Dataset(spark, data_dir)
    return offsets.consumer_lag(
        dataset.table("offset_commits"), dataset.table("raw_messages")
    )


CONSUMER_LAG_SQL = """
    WITH commits AS (
        SELECT consumer_group, topic_partition, committed_at, max(next_offset) AS next_offset
        FROM offset_commits GROUP BY ALL),
    ends AS (
        SELECT DISTINCT topic_partition, published_at AS committed_at,
               max(topic_offset) OVER (PARTITION BY topic_partition ORDER BY published_at) + 1
                   AS end_offset
        FROM raw_messages)
    SELECT consumer_group, c.topic_partition,
           make_timestamp(epoch_us(c.committed_at)) AS committed_at, next_offset, end_offset,
           greatest(end_offset - next_offset, 0) AS offset_lag,
           if(offset_lag > 0, greatest(epoch_us(c.committed_at) - epoch_us(published_at), 0) / 1e6,
              NULL) AS oldest_age_s
    FROM commits c
    ASOF LEFT JOIN ends e
        ON c.topic_partition = e.topic_partition AND c.committed_at >= e.committed_at
    ASOF LEFT JOIN raw_messages m
        ON c.topic_partition = m.topic_partition AND next_offset <= topic_offset
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic, i.e. the data loss that the jobs tolerate."""
    return offsets.offset_gaps(Dataset(spark, data_dir).table("raw_messages"))


OFFSET_GAPS_SQL = """
    SELECT topic_partition, lag(topic_offset) OVER log + 1 AS first_missing,
           topic_offset - 1 AS last_missing, topic_offset - first_missing AS missing,
           make_timestamp(epoch_us(lag(published_at) OVER log)) AS published_before,
           make_timestamp(epoch_us(published_at)) AS published_after
    FROM raw_messages WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset)
    QUALIFY missing > 0
"""
