"""Start streaming queries and configure their triggers, checkpoints, state stores and sinks."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire.sources.folders import Folder
from moodwire.sources.tables import Connector, Sink
from moodwire.sources.transports import MessageSource, StartingOffsets

BATCH_INTERVAL = "15 seconds"

# Unbounded state outgrows the heap, so use RocksDB unless the session configures a state store.
# Changelog checkpointing uploads only each batch's changes, and disabling row count tracking
# avoids a read before every write.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Transform = Callable[[DataFrame], DataFrame]

_STARTING = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    :param checkpoint: the checkpoint location for progress and state. A job resumes from it.
    :param start: the starting offsets in the topic, used only with a new checkpoint.
    :param drain: process the available data and stop, instead of running until stopped.
    :param interval: the trigger interval, overriding the job's default.
    :param state_partitions: the number of state partitions, overriding the session's number of
        shuffle partitions. The first run fixes this for the lifetime of the checkpoint.
    """

    checkpoint: str
    start: StartingOffsets = "latest"
    drain: bool = False
    interval: str | None = None
    state_partitions: int | None = None


def follow(
    source: MessageSource, settings: StreamSettings, name: str = "input"
) -> DataFrame:
    """Read the source's messages as a stream. Each source in a job needs a distinct ``name``."""
    return source.follow(settings.start, f"{settings.checkpoint}/inputs/{name}")


def append_stream(
    rows: DataFrame,
    sink: Sink,
    settings: StreamSettings,
    transform: Transform = lambda rows: rows,
) -> StreamingQuery:
    """Apply ``transform`` to a stream and append the result to ``sink``.

    For a table or topic, ``transform`` receives one micro-batch at a time and may use any batch
    operation. For a connector, it receives the streaming DataFrame.
    """
    if isinstance(sink, Connector):
        writer = transform(rows).writeStream.format(sink.format).options(**sink.options)
        return _start_query(rows.sparkSession, writer.outputMode("append"), settings)
    return for_each_batch(
        rows, lambda df, load_id: sink.append(transform(df), load_id), settings
    )


class StreamGroup:
    """Streaming queries that run as one job, each with its own sink and checkpoint subfolder."""

    def __init__(
        self, outputs: Mapping[str, tuple[DataFrame, Sink]], settings: StreamSettings
    ):
        self.queries: list[StreamingQuery] = []
        try:
            for name, (df, sink) in outputs.items():
                query_settings = replace(
                    settings, checkpoint=f"{settings.checkpoint}/{name}"
                )
                self.queries.append(append_stream(df, sink, query_settings))
        except BaseException:
            self.stop()
            raise

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


def for_each_batch(
    rows: DataFrame,
    write: Callable[[DataFrame, str], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write(batch_df, load_id)`` for every micro-batch.

    ``load_id`` is stable when a batch is retried after a failure, which allows idempotent table
    writes. It is unique across checkpoints, even though batch ids start at zero in each.
    """
    spark = rows.sparkSession
    stream_name = _get_stream_name(Folder(spark, settings.checkpoint))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful stream's session. A union uses its left side's session, so
        # this rebinds the batch to the original session, where AQE splits skewed writes and joins.
        rebound_df = spark.read.schema(batch_df.schema).parquet().unionByName(batch_df)
        write(rebound_df, f"{stream_name}-{batch_id:09d}")

    writer = rows.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    return _start_query(spark, writer, settings)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    if settings.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.interval or BATCH_INTERVAL)
    conf = {key: spark.conf.get(key, value) for key, value in STATE_DEFAULTS.items()}
    if settings.state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    # A query copies the session configuration when it starts.
    with _STARTING, _session_conf(spark, conf):
        return writer.option("checkpointLocation", settings.checkpoint).start()


def _get_stream_name(checkpoint: Folder) -> str:
    """Get or create a unique stream name that persists for the lifetime of the checkpoint."""
    if not checkpoint.partition_values("stream"):
        (checkpoint / f"stream={uuid.uuid4().hex}").create()
    return checkpoint.partition_values("stream")[0]


@contextmanager
def _session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
