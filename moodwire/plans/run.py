"""The execution context that named queries use to run a job end to end."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.lexicon import Lexicon
from moodwire.operators.scoring import Scorer, lexicon_scorer
from moodwire.schemas import QUARANTINED_MESSAGE_SCHEMA, STORED_POST_SCHEMA
from moodwire.sources.datasets import Dataset
from moodwire.sources.replay import REPLAY_BATCHES, ReplayFeed, replay
from moodwire.sources.tables import DayTable, Table
from moodwire.sources.transports import get_max_batch_bytes, stream_files
from moodwire.streaming.runner import StreamSettings
from moodwire.workspace import new_work_folder

# Every state store partition is checkpointed in every micro-batch, however small it is. These are
# the target input bytes per partition, for state with one entry per row or per time window.
PER_ROW_STATE_PARTITION_BYTES = 512 << 10
PER_WINDOW_STATE_PARTITION_BYTES = 16 << 20


class RunContext:
    """Context for a single run over a dataset. All output goes to a new shared work directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = Dataset(spark, data_dir)

    @cached_property
    def lexicon(self) -> Lexicon:
        """The dataset's lexicon."""
        return Lexicon(self.data.table("sentiment_lexicon"))

    @cached_property
    def scorer(self) -> Scorer:
        """The scorer for the dataset's lexicon."""
        return lexicon_scorer(self.lexicon)

    @cached_property
    def _folder(self) -> str:
        return new_work_folder(self.spark, "moodwire")

    def path(self, name: str) -> str:
        """Return the path for ``name`` in the work directory."""
        return f"{self._folder}/{name}"

    def table(self, name: str, schema: str) -> Table:
        """Return an empty table in the work directory."""
        return Table(self.spark, self.path(name), schema)

    def quarantine(self) -> Table:
        """Return this run's quarantine table for rejected messages."""
        return self.table("quarantine", QUARANTINED_MESSAGE_SCHEMA)

    def catalog_name(self) -> str:
        """Return a catalog table name unique to this run."""
        return self._folder.rpartition("/")[2].replace("-", "_")

    def warehouse(
        self, schema: str = STORED_POST_SCHEMA, name: str | None = None
    ) -> DayTable:
        """Return an empty warehouse table in the work directory, with an optional catalog ``name``."""
        return DayTable(self.spark, self.path("posts"), schema, name=name)

    def loaded_warehouse(self) -> DayTable:
        """Return a warehouse table populated with a copy of the stored posts."""
        table = self.warehouse()
        table.replace(self.data.table("stored_posts"))
        return table

    def drain(self, state_partitions: int | None = None) -> StreamSettings:
        """Return stream settings that process all available input and then stop."""
        checkpoint_path = self.path("checkpoint")
        return StreamSettings(
            checkpoint_path, "earliest", drain=True, state_partitions=state_partitions
        )

    def state_partitions(
        self, table_name: str, bytes_per_partition: int = PER_ROW_STATE_PARTITION_BYTES
    ) -> int:
        """Derive a state partition count from the table's size, capped at the shuffle partitions."""
        max_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return min(
            max_partitions, self.data.size(table_name) // bytes_per_partition + 1
        )

    def feed(
        self, name: str, arrival_col: str, columns: Sequence[str] = ("*",)
    ) -> ReplayFeed:
        """Build a feed that replays the selected ``columns`` of the named table as stream input.

        Rows are replayed in ``arrival_col`` order, in several batches sized to the batch byte limit.
        """
        num_batches = REPLAY_BATCHES + self.data.size(name) // get_max_batch_bytes(
            self.spark
        )
        return ReplayFeed(
            self.path(name),
            self.data.table(name).select(*columns),
            arrival_col,
            num_batches,
        )

    def replay_posts(
        self,
        job: Callable[[DataFrame, Table, StreamSettings], StreamingQuery],
        table: Table,
        columns: Sequence[str],
        state_partition_bytes: int = PER_WINDOW_STATE_PARTITION_BYTES,
    ) -> DataFrame:
        """Stream the stored posts through ``job`` into ``table``, and return the table's contents.

        The job receives ``timestamp`` and ``processed_at`` in addition to ``columns``.
        """
        columns = ["timestamp", "processed_at", *columns]
        feed = self.feed("stored_posts", "processed_at", columns)
        settings = self.drain(
            self.state_partitions("stored_posts", state_partition_bytes)
        )

        def start_query() -> StreamingQuery:
            posts = stream_files(self.spark, feed.path, STORED_POST_SCHEMA)
            return job(posts.select(*columns), table, settings)

        replay([feed], start_query)
        return table.read()
