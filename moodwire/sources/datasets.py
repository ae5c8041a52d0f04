"""Access to the directory of Parquet tables that the named queries read."""

from pyspark.sql import DataFrame, SparkSession

from moodwire import schemas
from moodwire.sources.folders import Folder
from moodwire.sources.transports import FolderTopic, spread

TABLE_SCHEMAS = {
    "raw_messages": schemas.TOPIC_MESSAGE_SCHEMA,
    "scored_messages": schemas.TOPIC_MESSAGE_SCHEMA,
    "queue_deliveries": schemas.QUEUE_DELIVERY_SCHEMA,
    "stored_posts": schemas.STORED_POST_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMIT_SCHEMA,
    "labeled_posts": schemas.LABELED_POST_SCHEMA,
    "sentiment_lexicon": schemas.LEXICON_TERM_SCHEMA,
    "lexicon_lines": schemas.LEXICON_LINE_SCHEMA,
    "events": "event_id BIGINT",
}

# Spark does not split files below this size, but parsing and scoring are expensive enough
# to benefit from much smaller tasks.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


class Dataset:
    """Tables stored at ``<path>/<name>.parquet``, each a single file or a directory of files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))

    def spread_table(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if it is small to parallelise expensive per-row work."""
        return spread(self.table(name), self._tasks_if_small(name))

    def topic(self, name: str) -> FolderTopic:
        """Return a file-backed topic over a table of topic messages."""
        num_tasks = self._tasks_if_small(name)
        return FolderTopic(self.spark, self.location(name), min_partitions=num_tasks)

    def size(self, name: str) -> int:
        """Return the table's size on disk in bytes."""
        return Folder(self.spark, self.location(name)).size()

    def location(self, name: str) -> str:
        """Return the table's path."""
        return f"{self._path}/{name}.parquet"

    def _tasks_if_small(self, name: str) -> int:
        """Return the target task count for a small table.

        Returns 0 if the scan already uses every core, so large tables are never shuffled.
        """
        size_bytes = self.size(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        if size_bytes >= num_cores * _MIN_SPLIT_BYTES:
            return 0
        return min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)


def stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's table of scored posts, the only input to most reports."""
    return Dataset(spark, data_dir).table("stored_posts")
