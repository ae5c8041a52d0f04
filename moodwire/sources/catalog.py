"""Catalog registration that exposes a warehouse table to SQL queries and dashboards."""

from collections.abc import Iterable, Mapping
from itertools import islice

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Partition values: (event date, load name).
Partition = tuple[str, str]

_PARTITIONS_PER_STATEMENT = 500


class CatalogEntry:
    """An external table with one partition per active load of each event date.

    The entry is metadata only, so dropping a partition or the table does not delete any files.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType, path: str):
        self._spark = spark
        self._name = ".".join(
            f"`{part.replace('`', '``')}`" for part in name.split(".")
        )
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self._name}
            ({schema.toNullable().toDDL()}, event_date DATE, load STRING) USING parquet
            PARTITIONED BY (event_date, load) LOCATION {_quote_sql_literal(path)}
            TBLPROPERTIES ('moodwire.path' = {_quote_sql_literal(path)})""")
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect())
        if properties.get("moodwire.path") != path:
            raise ValueError(f"the name {name} belongs to another table")

    def add(self, locations: Mapping[Partition, str]) -> None:
        """Register the given partitions, keeping the existing ones."""
        clauses = (
            f"{_format_partition_spec(key)} LOCATION {_quote_sql_literal(path)}"
            for key, path in locations.items()
        )
        self._alter("ADD IF NOT EXISTS", " ", clauses)

    def show_only(self, locations: Mapping[Partition, str]) -> None:
        """Sync the catalog to exactly the given partitions.

        Stale partitions are dropped first, so readers never see duplicate rows.
        """
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        registered = {
            tuple(part.partition("=")[2] for part in row[0].split("/"))
            for row in partition_rows
        }
        self._alter(
            "DROP IF EXISTS",
            ", ",
            map(_format_partition_spec, registered - locations.keys()),
        )
        self.add(
            {key: path for key, path in locations.items() if key not in registered}
        )

    def _alter(self, action: str, separator: str, clauses: Iterable[str]) -> None:
        clauses = iter(clauses)
        while batch := list(islice(clauses, _PARTITIONS_PER_STATEMENT)):
            self._spark.sql(
                f"ALTER TABLE {self._name} {action} {separator.join(batch)}"
            )


def _format_partition_spec(partition: Partition) -> str:
    event_date, load = map(_quote_sql_literal, partition)
    return f"PARTITION (event_date = {event_date}, load = {load})"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
