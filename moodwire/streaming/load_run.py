"""A load test that validates and benchmarks the ingest job with synthetic posts and no broker."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.scoring import Scorer
from moodwire.schemas import QUARANTINED_MESSAGE_SCHEMA
from moodwire.sources.folders import Folder
from moodwire.sources.generator import to_topic_messages, generate_posts
from moodwire.sources.tables import DayTable, Table
from moodwire.sources.transports import get_max_batch_bytes, open_transport
from moodwire.streaming.ingest import ingest_validated
from moodwire.streaming.runner import StreamSettings

BATCH_METRICS_SCHEMA = "batch BIGINT, messages BIGINT, seconds DOUBLE"
MIN_ROWS_PER_SECOND = 1000

_POLL_SECONDS = 5


def run_load_test(
    seq_df: DataFrame, seed: int, scorer: Scorer, folder: str
) -> DataFrame:
    """Ingest one generated post for each distinct ``seq`` and return a single-row report.

    The report reconciles the ``sent`` count with ``stored``, ``quarantined``, ``lost`` and
    ``doubled`` (duplicated), and includes the stream metrics ``batches``, ``mean_batch_s``,
    ``elapsed_s``, ``peak_rows_per_s`` and ``throughput_ok``. The topic, the output tables and a
    ``batches`` table of batch sizes and durations are written to ``folder``, which must be new.
    """
    spark = seq_df.sparkSession
    num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    sent = generate_posts(
        seq_df.select("seq").repartition(num_partitions, "seq").distinct(), seed
    )
    topic = Folder(spark, f"{folder}/topic")
    to_topic_messages(sent).write.parquet(topic.path)

    # Force a second batch even on a small run, to measure throughput after warm-up.
    max_batch_bytes = min(get_max_batch_bytes(spark), topic.size() * 2 // 3 + 1)
    source = open_transport(
        spark, topic.path, {"maxBytesPerTrigger": str(max_batch_bytes)}
    )
    table = DayTable(spark, f"{folder}/posts")
    quarantine = Table(spark, f"{folder}/quarantine", QUARANTINED_MESSAGE_SCHEMA)
    batch_metrics = Table(spark, f"{folder}/batches", BATCH_METRICS_SCHEMA)
    settings = StreamSettings(f"{folder}/checkpoint", "earliest", drain=True)
    start_time = time.monotonic()
    record_batch_metrics(
        ingest_validated(source, scorer, table, quarantine, settings), batch_metrics
    )
    elapsed = time.monotonic() - start_time

    peak_throughput = F.zeroifnull(F.max(F.col("messages") / F.col("seconds")))
    counts = _compute_delivery_counts(sent, table.read()) | {
        "quarantined": quarantine.read().count()
    }
    count_columns = ("sent", "stored", "quarantined", "lost", "doubled")
    return batch_metrics.read().agg(
        *(F.lit(counts[name]).cast("bigint").alias(name) for name in count_columns),
        F.count("*").alias("batches"),
        F.avg("seconds").alias("mean_batch_s"),
        F.lit(elapsed).alias("elapsed_s"),
        peak_throughput.alias("peak_rows_per_s"),
        (peak_throughput >= MIN_ROWS_PER_SECOND).alias("throughput_ok"),
    )


def record_batch_metrics(query: StreamingQuery, table: Table) -> None:
    """Wait for the query to end, appending a :data:`BATCH_METRICS_SCHEMA` row per non-empty batch."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        new_metrics = [
            (
                batch.batchId,
                batch.numInputRows,
                batch.durationMs["triggerExecution"] / 1000,
            )
            for batch in query.recentProgress
            if batch.batchId > last_batch_id and batch.numInputRows
        ]
        if new_metrics:
            table.append(
                table.spark.createDataFrame(new_metrics, BATCH_METRICS_SCHEMA).coalesce(
                    1
                )
            )
            last_batch_id = new_metrics[-1][0]


def _compute_delivery_counts(sent: DataFrame, stored: DataFrame) -> dict[str, int]:
    tagged_ids = sent.select("id", F.lit(True)).union(stored.select("id", F.lit(False)))
    was_sent = F.col("was_sent")
    by_id = tagged_ids.toDF("id", "was_sent").groupBy("id")
    by_id = by_id.agg(
        F.count_if(was_sent).alias("sent"), F.count_if(~was_sent).alias("stored")
    )
    totals = by_id.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("sent", "stored")),
        F.count_if(F.col("stored") == 0).alias("lost"),
        F.count_if((F.col("sent") > 0) & (F.col("stored") > 1)).alias("doubled"),
    )
    return totals.head().asDict()
