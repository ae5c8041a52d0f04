"""Sharding by extendible hashing (Fagin et al., 1979), using only Spark SQL functions.

Every row has a hash address, and each shard is a bucket of addresses with a common prefix. A bucket
is split on its next bit only if it exceeds the byte limit, so as the corpus grows, shards that
still fit keep their names and documents. Prefixes are encoded as integers with a leading 1 bit.

The directory maps fixed-length prefixes to buckets. It is stored in levels, each covering the
prefixes unresolved by the previous level, so one deep bucket does not double the whole directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.frames import save
from moodwire.operators.joins import join_lookup
from moodwire.operators.ordered import total, with_preceding_aggregates
from moodwire.workspace import truncate_lineage

SHARD_BYTES = 64 << 20
ADDRESS_BITS = 62

_TEXT_BITS = 26
_BITS_PER_LEVEL = 8
_ADDED_COLUMNS = ("n_bytes", "depth", "shard", "oversized")


@dataclass(frozen=True)
class DirectoryLevel:
    """Maps each ``prefix`` of ``depth`` bits to its ``bucket`` and an ``overflows`` flag."""

    depth: int
    entries: DataFrame


def hash_address() -> Column:
    """Return a row's address: id hash bits, then text hash bits to distinguish duplicate ids."""
    id_bits = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ADDRESS_BITS + _TEXT_BITS)
    text_bits = F.shiftrightunsigned(F.xxhash64("text"), 64 - _TEXT_BITS)
    return (1 << ADDRESS_BITS) + F.shiftleft(id_bits, _TEXT_BITS) + text_bits


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign each row to a shard containing at most ``max_bytes`` of UTF-8 text.

    Adds ``n_bytes`` (0 for null text), ``depth`` (the bucket's prefix length in bits), ``shard``
    (``s`` followed by the prefix bits) and ``oversized``. A text that exceeds the limit is flagged
    ``oversized`` and gets its own shard. Rows with the same id and text share an address; if they
    do not fit in one shard, they are split into overflow pages named ``<shard>-<page>``. A null id
    is hashed like any other value.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    rows = docs.select(
        F.struct("*").alias("row"),
        hash_address().alias("address"),
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )
    directory = build_directory(save(rows.drop("row"), "addresses"), max_bytes)
    rows = rows.withColumn("found", F.lit(None))
    for level in directory:
        entries = level.entries.select(
            "prefix", F.struct("bucket", "overflows").alias("entry")
        )
        rows = rows.withColumn("prefix", _address_prefix(level.depth))
        rows = join_lookup(rows, entries, ["prefix"], "left")
        rows = rows.withColumn("found", F.coalesce("found", "entry")).drop("entry")

    bits = F.substring(F.bin("found.bucket"), 2, ADDRESS_BITS)
    oversized = F.col("n_bytes") > max_bytes
    rows = rows.withColumns(
        {
            "depth": F.length(bits),
            "shard": F.concat(F.lit("s"), bits),
            "oversized": oversized,
        }
    )
    if not all(level.entries.filter("overflows").isEmpty() for level in directory):
        overflow_rows = _assign_overflow_pages(
            rows.filter("found.overflows"), max_bytes
        )
        rows = rows.filter("NOT found.overflows").unionByName(overflow_rows)
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return rows.select(*input_cols, *_ADDED_COLUMNS)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard under ``<path>/shard=<name>/`` and return the table.

    Rows are sorted by hash address, which gives a deterministic pseudorandom order. ``path`` must
    not already exist.
    """
    rows = assign_shards(docs, max_bytes)
    sorted_rows = rows.repartition("shard").sortWithinPartitions(
        "shard", hash_address()
    )
    sorted_rows.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def build_directory(sizes: DataFrame, max_bytes: int) -> list[DirectoryLevel]:
    """Split buckets of rows (``address``, ``n_bytes``) until each fits or has a single address.

    The first level has a few entries per shard and is almost always the only level needed.
    """
    min_shards = (sizes.agg(F.sum("n_bytes")).head()[0] or 0) // max_bytes
    levels = []
    min_depth = 0
    depth = min_shards.bit_length() + 2
    while True:
        depth = min(depth, ADDRESS_BITS)
        sizes = sizes.withColumn("prefix", _address_prefix(depth))
        entries = truncate_lineage(
            _find_leaf_buckets(sizes, min_depth, depth, max_bytes)
        )
        levels.append(DirectoryLevel(depth, entries))
        sizes = truncate_lineage(sizes.join(entries, "prefix", "anti"))
        if sizes.isEmpty():
            return levels
        min_depth = depth + 1
        depth = depth + _BITS_PER_LEVEL


def _address_prefix(depth: int) -> Column:
    return F.shiftright("address", ADDRESS_BITS - depth)


def _find_leaf_buckets(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each prefix to its shallowest enclosing bucket that needs no split, if one exists."""
    prefix_stats = sizes.groupBy("prefix").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.count("*").alias("n_rows"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    ancestors = F.array(
        *(F.shiftright("prefix", bits) for bits in range(depth - min_depth + 1))
    )
    exploded = prefix_stats.withColumn("bucket", F.explode(ancestors))
    fits = F.sum("n_bytes") <= max_bytes
    buckets = exploded.groupBy("bucket").agg(
        (fits | (F.min("lowest") == F.max("highest"))).alias("settled"),
        (~fits & (F.sum("n_rows") > 1)).alias("overflows"),
    )
    candidates = exploded.select("prefix", "bucket").join(
        buckets.filter("settled"), "bucket"
    )
    shallowest_bucket = F.min(F.struct("bucket", "overflows")).alias("entry")
    return (
        candidates.groupBy("prefix").agg(shallowest_bucket).select("prefix", "entry.*")
    )


def _assign_overflow_pages(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Number duplicate rows and assign overflow pages without shuffling them to a single task."""
    blocks = truncate_lineage(duplicates.withColumn("block", F.spark_partition_id()))
    numbered = with_preceding_aggregates(
        blocks, ["address"], "block", ["n_bytes"], before=total(F.lit(1))
    )
    page = F.expr(f"before DIV greatest({max_bytes} DIV n_bytes, 1)")
    return numbered.withColumn("shard", F.concat_ws("-", "shard", page)).select(
        *duplicates.columns
    )
