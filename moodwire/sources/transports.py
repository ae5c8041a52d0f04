"""Message transports: topics and queue subscriptions.

Every transport produces the same envelope schema, so jobs are transport-agnostic::

    source, topic_partition, topic_offset, message_id, published_at, value

``source`` is ``topic`` or ``queue``. Identifiers that a transport does not provide are null.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Literal, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.expressions import build_map_lookup
from moodwire.schemas import QUEUE_DELIVERY_SCHEMA, TOPIC_MESSAGE_SCHEMA
from moodwire.sources.folders import Folder
from moodwire.sources.tables import Table

# Where a stream with a new checkpoint starts: latest, earliest, or an offset per partition.
StartingOffsets = Literal["latest", "earliest"] | Mapping[int, int]

# Micro-batch size limits, unless overridden by options. Any backlog is left for later batches.
BATCH_BYTES_PER_CORE = 256 << 20
BATCH_MESSAGES_PER_CORE = 500_000

_ENVELOPE = {
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    "message_id": "bigint",
    "published_at": "timestamp",
    "value": "binary",
}
# monotonically_increasing_id() stores the row index within a partition in the low 33 bits.
_ROWS_PER_TASK = 1 << 33
# By default, Spark ignores files a week older than the newest, which would skip restored files.
_ANY_FILE_AGE = "365000d"


class MessageSource(Protocol):
    """A source of messages for a streaming job."""

    redelivers: ClassVar[bool]

    def follow(self, start: StartingOffsets, checkpoint: str) -> DataFrame:
        """Return a stream of envelopes. ``start`` applies only when ``checkpoint`` is new."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    format: ClassVar[str] = "kafka"
    redelivers: ClassVar[bool] = False

    def reader_options(self, start: StartingOffsets) -> dict[str, str]:
        """Build the connector options. Offsets that the broker no longer retains are skipped."""
        if not isinstance(start, str):
            start = json.dumps(
                {
                    self.name: {
                        str(partition): offset for partition, offset in start.items()
                    }
                }
            )
        max_offsets = (
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(max_offsets),
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all messages that the topic retains."""
        reader = self.spark.read.format(self.format).options(
            **self.reader_options("earliest")
        )
        return from_kafka_records(reader.load())

    def follow(self, start: StartingOffsets, checkpoint: str) -> DataFrame:
        """Read the topic as a stream."""
        reader = self.spark.readStream.format(self.format).options(
            **self.reader_options(start)
        )
        return from_kafka_records(reader.load())

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Publish each row's ``value`` without a key. Retrying a load publishes duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        rows.select("value").write.format(self.format).options(**options).mode(
            "append"
        ).save()


@dataclass
class _TopicEndOffsets:
    """The next offset of each partition, cached as of a given load count."""

    loads: int = 0
    offsets: dict[str, int] = field(default_factory=dict)

    def advance(self, messages: DataFrame, load_count: int) -> None:
        by_partition = messages.groupBy(F.col("topic_partition").cast("string"))
        self.offsets.update(by_partition.agg(F.max("topic_offset") + 1).collect())
        self.loads = load_count


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, used as an archive or in place of a broker.

    ``min_partitions`` repartitions each batch so that even a few files use that many tasks.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    min_partitions: int = 0
    _ends: _TopicEndOffsets = field(
        default_factory=_TopicEndOffsets, init=False, repr=False, compare=False
    )
    redelivers: ClassVar[bool] = False

    def read(self) -> DataFrame:
        """Read all messages in the folder."""
        reader = self.spark.read.schema(TOPIC_MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return to_envelope(
            spread(reader.parquet(self.path), self.min_partitions), "topic"
        )

    def follow(self, start: StartingOffsets, checkpoint: str) -> DataFrame:
        """Read the folder as a stream. Partitions not listed in ``start`` are read in full.

        As with a broker, messages deleted by retention before they are read are skipped.
        """
        options = with_batch_size_limit(
            self.spark, {"ignoreMissingFiles": "true", **self.options}
        )
        messages = stream_files(self.spark, self.path, TOPIC_MESSAGE_SCHEMA, options)
        if offsets := self._first_offsets(start, checkpoint):
            get_start_offset = build_map_lookup(
                {str(key): value for key, value in offsets.items()}, "BIGINT"
            )
            is_before_start = F.col("topic_offset") < get_start_offset(
                F.col("topic_partition").cast("string")
            )
            messages = messages.filter(~is_before_start.eqNullSafe(True))
        return to_envelope(spread(messages, self.min_partitions), "topic")

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Publish each row's ``value``, unless a load with this name was already published.

        Each task writes one topic partition, continuing from that partition's end offset.
        """
        table = Table(self.spark, self.path, TOPIC_MESSAGE_SCHEMA)
        end_offsets = self._ends
        if (load_count := table.load_count()) != end_offsets.loads:
            end_offsets.advance(table.read(), load_count)
        base_offset = build_map_lookup(end_offsets.offsets, "BIGINT")(
            F.col("topic_partition").cast("string")
        )
        row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        partitioned = rows.select(
            "value", F.spark_partition_id().alias("topic_partition")
        )
        messages = partitioned.withColumns(
            {
                "topic_offset": F.zeroifnull(base_offset) + row_index,
                "published_at": F.current_timestamp(),
            }
        )
        load = load or f"run-{uuid.uuid4().hex}"
        table.append(messages, load)
        if table.load_count() == load_count + 1:
            end_offsets.advance(table.read_load(load), load_count + 1)

    def _first_offsets(self, start: StartingOffsets, checkpoint: str) -> dict[int, int]:
        """Return the starting offsets, saved on the first run so a restart skips no messages."""
        schema = "topic_partition BIGINT, first_offset BIGINT"
        offsets_table = Table(self.spark, f"{checkpoint}/first_offsets", schema)
        started_marker = Folder(self.spark, f"{checkpoint}/started")
        if not started_marker.exists():
            if start == "latest":
                end_offset = (F.max("topic_offset") + 1).alias("first_offset")
                offsets_table.replace(
                    self.read().groupBy("topic_partition").agg(end_offset)
                )
            elif start and start != "earliest":
                explicit_offsets = pa.table(
                    [list(start), list(start.values())], offsets_table.schema.names
                )
                offsets_table.replace(self.spark.createDataFrame(explicit_offsets))
            started_marker.create()
        return (
            dict(offsets_table.read().collect()) if offsets_table.load_count() else {}
        )


Topic = KafkaTopic | FolderTopic


@dataclass(frozen=True)
class Subscription:
    """A queue with at-least-once delivery. Redelivered messages keep their ``message_id``.

    With the default format, ``address`` is a folder of Parquet deliveries. Otherwise it is the
    connector's ``subscription`` option, and ``columns`` maps ``message_id``, ``published_at``
    and ``value`` to SQL expressions where the connector uses different column names.
    """

    spark: SparkSession
    address: str
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    columns: Mapping[str, str] = field(default_factory=dict)
    redelivers: ClassVar[bool] = True

    def follow(self, start: StartingOffsets, checkpoint: str) -> DataFrame:
        """Stream all pending messages. Subscriptions have no offsets, so ``start`` is ignored."""
        if self.format == "parquet":
            options = with_batch_size_limit(self.spark, self.options)
            deliveries = stream_files(
                self.spark, self.address, QUEUE_DELIVERY_SCHEMA, options
            )
        else:
            reader = self.spark.readStream.format(self.format)
            deliveries = reader.options(
                subscription=self.address, **self.options
            ).load()
        mapped_columns = {
            name: F.expr(expression) for name, expression in self.columns.items()
        }
        return to_envelope(deliveries, "queue", **mapped_columns)


def open_transport(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic | Subscription:
    """Open a topic or subscription based on the address scheme.

    ``kafka://host:9092/name``     a Kafka topic
    ``queue:<folder>``             a folder-backed subscription
    ``queue+<format>:<name>``      a subscription read by that Spark connector
    anything else                  a folder-backed topic

    An option such as ``column.value=data`` maps a subscription's ``data`` column to ``value``.
    """
    options = dict(options or {})
    scheme, _, location = address.partition(":")
    if scheme == "kafka":
        servers, _, name = location.removeprefix("//").partition("/")
        if not (servers and name):
            raise ValueError(f"expected kafka://servers/topic, not {address!r}")
        return KafkaTopic(spark, servers, name, options)
    transport_type, _, connector = scheme.partition("+")
    if transport_type == "queue" and location:
        column_keys = [key for key in options if key.startswith("column.")]
        columns = {key.removeprefix("column."): options.pop(key) for key in column_keys}
        return Subscription(spark, location, options, connector or "parquet", columns)
    return FolderTopic(spark, address, options)


def to_envelope(records: DataFrame, source: str, **columns: Column) -> DataFrame:
    """Convert a transport's records to the common envelope schema."""
    available = {name: records[name] for name in records.columns} | columns
    return records.select(
        F.lit(source).alias("source"),
        *(
            available.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in _ENVELOPE.items()
        ),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka connector to the envelope schema."""
    return to_envelope(
        records,
        "topic",
        topic_partition=F.col("partition"),
        topic_offset=F.col("offset"),
        published_at=F.col("timestamp"),
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, or read a single file as a stream."""
    if Folder(spark, path).is_file():
        # The file source accepts only folders and glob patterns.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_ANY_FILE_AGE)
    return reader.options(**(options or {})).parquet(path)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return a batch size in bytes that keeps the cluster busy without overloading it."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def with_batch_size_limit(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the file source options with a default batch size limit, unless one is already set."""
    if {"maxFilesPerTrigger", "maxBytesPerTrigger"} & options.keys():
        return dict(options)
    return {"maxBytesPerTrigger": str(get_max_batch_bytes(spark)), **options}


def spread(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the rows into ``num_partitions``, or leave them unchanged if it is below two."""
    return rows.repartition(num_partitions) if num_partitions > 1 else rows
