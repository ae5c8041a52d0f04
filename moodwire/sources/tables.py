"""Versioned Parquet tables with idempotent, non-destructive writes.

Each write is a named *load*. Spark writes it to a staging folder, and a rename publishes it
unless a load with that name already exists, so a retried micro-batch adds no duplicates. Replacing
rows creates a new *version* alongside the old one, and readers use the latest::

    alerts/version=3/load=<name>/part-*.parquet
    posts/event_date=2025-06-10/version=0/load=<name>/part-*.parquet

Files are never overwritten, so running queries are unaffected. A job deletes only long-superseded
versions that it wrote itself; :func:`list_superseded_folders` lists the others. A table supports
appends during compaction, but only one replacing writer at a time. It requires a file system with
atomic folder renames; on any other, write through a :class:`Connector`.
"""

import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial
from itertools import compress
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from moodwire.functions.expressions import build_map_lookup
from moodwire.functions.times import date_literal, utc_date
from moodwire.operators.joins import join_lookup
from moodwire.operators.ordered import latest_per_key
from moodwire.schemas import STORED_POST_SCHEMA
from moodwire.sources.catalog import CatalogEntry
from moodwire.sources.folders import Folder

RETENTION_DAYS = 90

# A day with more than this fraction of a write's rows is salted across several tasks.
BUSY_DAY_SHARE = 0.1

_LOAD = StructField("load", StringType())
_EVENT_DATE = StructField("event_date", DateType())
_FILE_SYSTEM_THREADS = 8
_ROWS_PER_LANE, _MOST_LANES = 2000, 32


class Appendable(Protocol):
    """A table or topic that accepts rows in named loads."""

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append the rows."""


@dataclass(frozen=True)
class Connector:
    """A table or sink backed by a Spark data source, such as ``parquet`` or ``bigquery``."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table directly with the configured format and options."""
        return spark.read.format(self.format).options(**self.options).load()


Sink = Appendable | Connector


class Table:
    """An unpartitioned table. ``schema`` is DDL, and its NOT NULL constraints are enforced."""

    # At one version per batch, a reader has half an hour before its version is deleted.
    KEPT_VERSIONS = 120

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)
        self._folder.require_only("version")
        self._versions = _Versions(self._folder)
        self._own_versions: deque[Folder] = deque()

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing was written yet."""
        return self._read(self._versions.all()[-1:])

    def read_load(self, load: str) -> DataFrame:
        """Read a single load from the current version."""
        return self._read([self._versions.current() / f"load={load}"])

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append the rows, unless a load with this name was already published."""
        self._write(rows, _validate_load_name(load), replace=False)

    def replace(self, rows: DataFrame, load: str | None = None) -> None:
        """Atomically replace the table's contents with ``rows``."""
        self._write(rows, _validate_load_name(load), replace=True)

    def load_count(self) -> int:
        """Return the number of loads in the current version."""
        return self._versions.load_count()

    def _read(self, folders: Iterable[Folder]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *self.schema.names
        )

    def _write(self, rows: DataFrame, load: str, replace: bool) -> None:
        # A retried load is still computed, because that is how a stateful stream commits its state.
        with self._folder.staging() as staging:
            staged = staging / "rows"
            enforce_schema(rows, self.schema).write.parquet(
                f"{staged.path}/load={load}"
            )
            if version := self._versions.publish(staged, load, replace):
                self._own_versions.append(version)
        if len(self._own_versions) > self.KEPT_VERSIONS:
            self._own_versions.popleft().remove()


class MergeTable(Table):
    """A merge-on-read table that supports upserts.

    ``merge`` reduces rows to their current state, for example the latest per key. It must give the
    same result however its input was previously merged, and combine only rows with equal ``keys``.
    """

    # Rewrite budget per load: a fixed size, or a multiple of the average pending load's size.
    REWRITE_BYTES = 16 << 20
    REWRITE_FACTOR = 2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._key = F.xxhash64(*keys).alias("_key")
        self._bulk: Folder | None = None

    @classmethod
    def of_latest(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> "MergeTable":
        """Open a table that keeps the latest row per key, as ranked by ``order``."""
        return cls(
            spark, path, schema, partial(latest_per_key, keys=keys, order=order), keys
        )

    def read(self) -> DataFrame:
        """Read the current rows, merging only the keys that have pending changes."""
        if self.load_count() <= 1:
            return super().read()
        *pending_loads, base_load = self._loads_by_size()
        changes, existing = self._read(pending_loads), self._read([base_load])
        existing = self._marked(existing, changes)
        matched, unmatched = (
            existing.filter(condition).select(*self.schema.names)
            for condition in ("_hit", "_hit IS NULL")
        )
        return unmatched.unionByName(self._merge(matched.unionByName(changes)))

    def read_matching(self, lookup_rows: DataFrame) -> DataFrame:
        """Read the current rows whose keys appear in ``lookup_rows``, filtering before merging."""
        if not self.load_count():
            return super().read()
        return self._merge(
            self._marked(super().read(), lookup_rows)
            .filter("_hit")
            .drop("_key", "_hit")
        )

    def upsert(self, changes: DataFrame, load: str | None = None) -> None:
        """Merge the changes into the table, unless a load with this name was already published.

        A small table is rewritten immediately. A large one appends the changes and is rewritten
        once enough loads accumulate, so a batch's amortized cost is proportional to its size.
        A rewrite merges the existing rows and the changes in a single pass, reading each once.
        """
        changes = changes.select(*self.schema.names)
        if not self._is_rewrite_due():
            self.append(self._merge(changes), load)
            return
        loads = self._loads_by_size()
        existing = self._read(loads[-1:])
        # Scan pending loads separately; with the base load they would be packed into larger tasks.
        if pending_loads := loads[:-1]:
            existing = existing.unionByName(self._read(pending_loads))
        self.replace(self._merge(existing.unionByName(changes)), load)

    def _loads_by_size(self) -> list[Folder]:
        return sorted(self._versions.loads().values(), key=Folder.size)

    def _is_rewrite_due(self) -> bool:
        current_version = self._versions.current()
        load_count = self.load_count()
        total_bytes = current_version.size()
        budget_bytes = self.REWRITE_BYTES
        if load_count > 1:
            # Find the base load once per version, since a version may have thousands of loads.
            if not self._bulk or self._bulk.parent().path != current_version.path:
                self._bulk = self._loads_by_size()[-1]
            mean_pending_bytes = (total_bytes - self._bulk.size()) / (load_count - 1)
            budget_bytes = max(budget_bytes, self.REWRITE_FACTOR * mean_pending_bytes)
        return total_bytes / max(1, load_count) < budget_bytes

    def _marked(self, existing: DataFrame, lookup_rows: DataFrame) -> DataFrame:
        keys = lookup_rows.select(self._key).distinct().withColumn("_hit", F.lit(True))
        return join_lookup(existing.select("*", self._key), keys, ["_key"], "left")


class DayTable:
    """The warehouse table, partitioned by the UTC date of ``timestamp`` and sorted within files.

    Each partition is versioned independently, so it can be replaced or expired atomically without
    affecting the others, and reading it lists only its own files.

    A write first counts rows per day to detect skew. If they are expensive to compute, pass cheaper
    rows with a similar ``timestamp`` distribution as ``dated_like``; this affects only performance.

    With a ``name``, the table is registered in the session catalog and updated on every write.
    SQL queries then exclude the replaced and expired rows that a direct folder read would return.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = STORED_POST_SCHEMA,
        cluster_by: Sequence[str] = ("platform", "user"),
        name: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)
        self._cluster_by = cluster_by
        self._folder.require_only("event_date")
        for day in self._days()[:1]:
            (self._folder / f"event_date={day}").require_only("version")
        self._entry = name and CatalogEntry(
            spark, name, self.schema, self._folder.uri()
        )
        self._refresh_entry()

    def read(self, with_load: bool = False) -> DataFrame:
        """Read the current rows with their ``event_date`` and, optionally, their ``load`` name."""
        rows = self._read(self._days())
        return rows if with_load else rows.drop("load")

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the current rows of the given date partitions."""
        return self._read(day.isoformat() for day in days).drop("load")

    def append(
        self,
        rows: DataFrame,
        load: str | None = None,
        dated_like: DataFrame | None = None,
    ) -> None:
        """Append the rows, skipping partitions that already have a load with this name."""
        load = _validate_load_name(load)
        days = self._write(
            enforce_schema(rows, self.schema), dated_like, load, replace=False
        )
        if self._entry:
            folders = {
                (day, load): self._day(day).current() / f"load={load}" for day in days
            }
            self._entry.add(
                {
                    key: folder.uri()
                    for key, folder in folders.items()
                    if folder.exists()
                }
            )

    def replace(
        self,
        rows: DataFrame,
        first: date = date.min,
        last: date = date.max,
        dated_like: DataFrame | None = None,
    ) -> None:
        """Replace all partitions from ``first`` through ``last`` with the rows in that range."""
        in_range = utc_date("timestamp").between(
            date_literal(first), date_literal(last)
        )
        rows_in_range = enforce_schema(rows, self.schema).filter(in_range)
        dated_like = None if dated_like is None else dated_like.filter(in_range)
        written_days = self._write(
            rows_in_range, dated_like, _validate_load_name(None), replace=True
        )
        for day in set(self._days(first, last)).difference(written_days):
            self._day(day).clear()
        self._refresh_entry()

    def expire(self, as_of: date, days: int = RETENTION_DAYS) -> list[date]:
        """Clear partitions ``days`` or more before ``as_of``; return the dates that had rows."""
        expired_days = self._days(date.min, as_of - timedelta(days))
        cleared_days = [
            date.fromisoformat(day) for day in expired_days if self._day(day).clear()
        ]
        self._refresh_entry()
        return cleared_days

    def consolidate(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Compact each multi-load partition in the range into one load; return the dates compacted.

        Streaming leaves thousands of small files per partition, which slows down reads. The stream
        can keep running: a partition that receives a load meanwhile is skipped until a later run.
        """
        loads = {day: self._day(day).loads() for day in self._days(first, last)}
        loads = {
            day: day_loads for day, day_loads in loads.items() if len(day_loads) > 1
        }
        if not loads:
            return []
        versions = {
            day: next(iter(day_loads.values())).parent()
            for day, day_loads in loads.items()
        }

        def find_new_loads(day: str) -> set[str]:
            return set(versions[day].partition_values("load")) - loads[day].keys()

        def is_unchanged(day: str) -> bool:
            return self._day(day).current().path == versions[
                day
            ].path and not find_new_loads(day)

        # Infer the schema from the files to preserve columns that are not in self.schema.
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        rows = reader.parquet(
            *(load.path for day_loads in loads.values() for load in day_loads.values())
        )
        compacted_days = self._write(
            rows, None, _validate_load_name(None), replace=True, only_if=is_unchanged
        )
        for day in compacted_days:
            for load in find_new_loads(day):
                concurrent_rows = reader.parquet(f"{versions[day].path}/load={load}")
                self._write(concurrent_rows, None, _carried(load), replace=False)
        self._refresh_entry()
        return list(map(date.fromisoformat, compacted_days))

    def _refresh_entry(self) -> None:
        if self._entry:
            partition_locations = {
                (day, load): folder.uri()
                for day in self._days()
                for load, folder in self._day(day).loads().items()
            }
            self._entry.show_only(partition_locations)

    def _days(self, first: date = date.min, last: date = date.max) -> list[str]:
        days = self._folder.partition_values("event_date")
        return [day for day in days if first <= date.fromisoformat(day) <= last]

    def _day(self, day: str) -> "_Versions":
        return _Versions(self._folder / f"event_date={day}")

    def _folders(self, days: Iterable[str]) -> list[str]:
        return [version.path for day in days for version in self._day(day).all()[-1:]]

    def _read(self, days: Iterable[str]) -> DataFrame:
        folders = self._folders(days)
        schema = StructType([*self.schema, _EVENT_DATE, _LOAD])
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", self._folder.path)
        return reader.parquet(*folders).select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        dated_like: DataFrame | None,
        load: str,
        replace: bool,
        only_if: Callable[[str], bool] = lambda day: True,
    ) -> list[str]:
        clustered = (
            _repartition_by_day(rows, rows if dated_like is None else dated_like)
            .withColumn("load", F.lit(load))
            .sortWithinPartitions("event_date", "load", *self._cluster_by)
        )
        with self._folder.staging() as staging:
            staged = staging / "rows"
            clustered.write.partitionBy("event_date", "load").parquet(staged.path)
            days = staged.partition_values("event_date")

            def publish_partition(day: str) -> bool:
                if should_publish := only_if(day):
                    self._day(day).publish(staged / f"event_date={day}", load, replace)
                return should_publish

            with ThreadPoolExecutor(_FILE_SYSTEM_THREADS) as pool:
                return list(compress(days, pool.map(publish_partition, days)))


def read_table(
    spark: SparkSession, path: str, schema: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the :class:`Table`, :class:`DayTable` or plain Parquet data at ``path``.

    For a :class:`DayTable`, ``days`` limits which partitions are listed and read.
    """
    folder = Folder(spark, path)
    if folder.partition_values("version"):
        return Table(spark, path, schema).read()
    sample_days = folder.partition_values("event_date")[:1]
    if any(
        (folder / f"event_date={day}").partition_values("version")
        for day in sample_days
    ):
        table = DayTable(spark, path, schema)
        return table.read() if days is None else table.read_days(days)
    return spark.read.schema(schema).parquet(path)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List a table's replaced and expired version folders, which new queries no longer read."""
    root = Folder(spark, path)
    folders = [
        root,
        *(root / f"event_date={day}" for day in root.partition_values("event_date")),
    ]
    return [
        version.path for folder in folders for version in _Versions(folder).all()[:-1]
    ]


class _Versions:
    """The numbered versions inside a table or partition folder."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def all(self) -> list[Folder]:
        """Return all version folders, ordered from oldest to current."""
        return [self._version(number) for number in self._numbers()]

    def current(self) -> Folder:
        return self._version(max(self._numbers(), default=0))

    def load_count(self) -> int:
        return self.current().partition_count("load")

    def loads(self) -> dict[str, Folder]:
        version = self.current()
        return {
            load: version / f"load={load}" for load in version.partition_values("load")
        }

    def publish(self, staged: Folder, load: str, replace: bool) -> Folder | None:
        """Publish the load in ``staged`` and return the new version, if one was created."""
        name = f"load={load}"
        numbers = self._numbers()
        if any((self._version(number) / name).exists() for number in reversed(numbers)):
            return None
        if numbers and not replace:
            published = (staged / name).move_to(self._version(numbers[-1]) / name)
            if self._version(numbers[-1] + 1).exists():
                # A concurrent writer superseded this version, so move the load to the new one.
                destination = self.current() / f"load={_carried(load)}"
                if not destination.exists():
                    published.move_to(destination)
            return None
        self._folder.create()
        return staged.move_to(self._version(numbers[-1] + 1 if numbers else 0))

    def clear(self) -> bool:
        """Create an empty version if the current one has loads; return whether one was created."""
        if not self.load_count():
            return False
        self._version(self._numbers()[-1] + 1).create()
        return True

    def _numbers(self) -> list[int]:
        return sorted(map(int, self._folder.partition_values("version")))

    def _version(self, number: int) -> Folder:
        return self._folder / f"version={number}"


def _repartition_by_day(rows: DataFrame, rows_to_count: DataFrame) -> DataFrame:
    """Add ``event_date`` and repartition by it, salting skewed dates such as the current day."""
    day = utc_date("timestamp").cast("string")
    # The rollup total sorts first, and at most 1 / BUSY_DAY_SHARE days can exceed the threshold.
    daily_counts = rows_to_count.select(day.alias("day")).dropna().rollup("day").count()
    counts = dict(
        daily_counts.orderBy(F.desc("count"), "day").take(1 + int(1 / BUSY_DAY_SHARE))
    )
    skew_threshold = BUSY_DAY_SHARE * (counts.pop(None, None) or 0)
    rows = rows.withColumn("event_date", utc_date("timestamp"))
    if max(counts.values(), default=_ROWS_PER_LANE) < _ROWS_PER_LANE:
        # When all partitions are small, file creation dominates, which byte sizes do not reflect.
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "event_date"
        )
    salt_buckets = {
        event_date: min(_MOST_LANES, count // _ROWS_PER_LANE + 1)
        for event_date, count in counts.items()
        if count > skew_threshold
    }
    # The partition ID distinguishes identical rows and is stable across task retries.
    row_hash = F.xxhash64("timestamp", F.spark_partition_id())
    salt = F.pmod(
        row_hash, F.coalesce(build_map_lookup(salt_buckets, "INT")(day), F.lit(1))
    )
    # Rebalancing coalesces small partitions and splits any large date or salt bucket.
    return (
        rows.withColumn("_lane", salt)
        .hint("rebalance", "event_date", "_lane")
        .drop("_lane")
    )


def _carried(load: str) -> str:
    """Return the name used to carry a concurrent load over to a new version exactly once."""
    return f"{load}-carried"


def _validate_load_name(load: str | None) -> str:
    if load is None:
        return f"run-{uuid.uuid4().hex}"
    if not re.fullmatch(r"[A-Za-z0-9_-]+", load):
        raise ValueError(
            f"a load's name takes letters, digits, '_' and '-', not {load!r}"
        )
    return load


def enforce_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast the schema's columns. A null in a NOT NULL column fails the write."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Check explicitly, because Spark would resolve a missing `user` column to the current user.
    if missing_columns := [name for name in schema.names if name not in rows.columns]:
        raise ValueError(f"the rows lack the table's columns {missing_columns}")

    def build_cast_expr(target: StructField) -> str:
        expr = f"CAST(`{target.name}` AS {target.dataType.simpleString()})"
        if not target.nullable:
            expr = f"coalesce({expr}, raise_error('column {target.name} must not be null'))"
        return f"{expr} AS `{target.name}`"

    return rows.selectExpr(*map(build_cast_expr, schema))
