"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from moodwire.workspace import truncate_lineage

BROADCAST_BYTES = 64 << 20
HOT_KEYS = 10_000

_BYTES_PER_FIELD = 16


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key; ``how`` is inner or left.

    The table is materialized once and its size estimated. It is broadcast if it is small enough,
    and joined by :func:`join_skewed` otherwise.
    """
    table = truncate_lineage(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return join_skewed(rows, table, find_hot_keys(rows, on), how)


def join_skewed(
    rows: DataFrame, table: DataFrame, hot: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a large ``table`` that has one row per key, avoiding straggler tasks.

    Only the table's rows for the keys from :func:`find_hot_keys` are broadcast. The other rows are
    shuffled, and none of their keys accounts for more than one in :data:`HOT_KEYS` of all rows.
    A null key matches nothing, but can still be a hot key.
    """
    keys = hot.columns
    hot = F.broadcast(hot.select(F.struct(*keys).alias("_hot")))
    is_hot = [F.col(key).eqNullSafe(F.col("_hot")[key]) for key in keys]
    hot_lookup = F.broadcast(table.join(hot, is_hot, "semi"))
    hot_joined = rows.join(hot, is_hot, "semi").join(hot_lookup, keys, how)
    return hot_joined.unionByName(rows.join(hot, is_hot, "anti").join(table, keys, how))


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the :data:`HOT_KEYS` most frequent keys; ``weight`` names a precomputed count."""
    counts = (
        rows.withColumn("count", F.col(weight)) if weight else rows.groupBy(*on).count()
    )
    return truncate_lineage(
        counts.orderBy(F.desc("count"), *on).limit(HOT_KEYS).select(*on)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is at most :data:`BROADCAST_BYTES`.

    Array and map columns are not supported.
    """
    row_bytes = sum(_bytes(F.col(field.name), field.dataType) for field in table.schema)
    return (table.agg(F.sum(row_bytes)).head()[0] or 0) <= BROADCAST_BYTES


def _bytes(value: Column, kind: DataType) -> Column:
    size = F.lit(_BYTES_PER_FIELD)
    if isinstance(kind, ArrayType | MapType):
        raise TypeError(f"cannot measure a column of {kind.simpleString()}")
    if isinstance(kind, StructType):
        return sum((_bytes(value[field.name], field.dataType) for field in kind), size)
    if isinstance(kind, StringType | BinaryType):
        return size + F.zeroifnull(F.octet_length(value))
    return size
