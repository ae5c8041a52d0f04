"""Shared helpers for reading, materialising, joining and transforming document DataFrames."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from math import ceil
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import moodwire
from moodwire.llm.texts import Texts, byte_sizes, slice_by_size
from moodwire.operators.joins import find_hot_keys, join_skewed
from moodwire.workspace import new_work_folder

MAX_RANK = (1 << 63) - 1
ROW_KEY = ["doc_rank", "text_hash"]

_FAN_IN = 32

Batches = Iterator[pa.RecordBatch]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path in a new shared workspace subfolder that is deleted on application exit."""
    folder = new_work_folder(spark, name)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/table"


def save(rows: DataFrame, name: str) -> DataFrame:
    """Materialise ``rows`` as a Parquet table in the shared workspace and read it back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def row_key_columns() -> list[Column]:
    """Return the :data:`ROW_KEY` columns, which order documents even with null or duplicate ids."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))
    return [rank.alias("doc_rank"), F.xxhash64("text").alias("text_hash")]


def join_on_row_key(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join ``results`` on the row key as the struct column ``name``, null if unmatched."""
    condition = [
        key == F.col(name)[field]
        for key, field in zip(row_key_columns(), ROW_KEY, strict=True)
    ]
    return docs.join(results.select(F.struct("*").alias(name)), condition, "left")


def filter_duplicate_keys(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Keep rows with a duplicate key and add per-key aggregates; hot keys are not shuffled."""
    keys = (
        rows.groupBy(key)
        .agg(F.count("*").alias("copies"), *aggregates)
        .where("copies > 1")
    )
    keys = save(keys, f"repeated-{key}s")
    return join_skewed(
        rows, keys.drop("copies"), find_hot_keys(keys, [key], weight="copies")
    )


def temp_column_name() -> str:
    """Return a unique column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Mapping[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with exactly ``schema`` from named lists, NumPy or Arrow arrays."""
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def make_importable(spark: SparkSession) -> None:
    """Add the library to ``PYTHONPATH`` so local workers can import it from any directory."""
    environment = spark.sparkContext.environment
    root = str(Path(moodwire.__file__).parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def make_text_udf(
    spark: SparkSession,
    func: Callable[[Texts], Mapping[str, object]],
    ddl: str,
    once: bool = True,
) -> Callable[[Column | str], Column]:
    """Wrap a function over a chunk of texts as an Arrow UDF that returns one struct per text.

    With ``once``, the UDF is marked nondeterministic so a downstream filter on its result does not
    evaluate it again. Without it, filters on other columns can be pushed down below the UDF.
    """
    make_importable(spark)
    schema = arrow_schema(ddl)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            func(Texts.of(texts[chunk])) for chunk in slice_by_size(byte_sizes(texts))
        )
        return pa.concat_arrays(
            [record_batch(result, schema).to_struct_array() for result in results]
        )

    udf = F.arrow_udf(process_texts, StructType.fromDDL(ddl))
    return udf.asNondeterministic() if once else udf


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Mapping[str, object]]], ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    make_importable(rows.sparkSession)
    schema = arrow_schema(ddl)
    return rows.mapInArrow(
        lambda batches: (record_batch(c, schema) for c in func(batches)), ddl
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[Batches], Iterable[Mapping[str, object]]],
    ddl: str,
) -> DataFrame:
    """Like :func:`map_batches`, but group by ``key`` and call ``func`` once per group."""
    make_importable(rows.sparkSession)
    schema = arrow_schema(ddl)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (record_batch(columns, schema) for columns in func(batches))

    return rows.groupBy(key).applyInArrow(process_group, ddl)


def tree_aggregate(
    rows: DataFrame,
    summarise: Callable[[Batches], pa.Table],
    merge: Callable[[Iterator[pa.Table]], pa.Table],
) -> pa.Table:
    """Summarise each partition as a table of bounded size, then merge them by tree reduction.

    Each process receives at most about 32 summaries, regardless of the number of partitions.
    """

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> pa.Table:
        return merge(
            unpack(summary) for batch in batches for summary in batch["summary"]
        )

    def aggregate_partitions(
        df: DataFrame, func: Callable[[Batches], pa.Table]
    ) -> DataFrame:
        return map_batches(
            df, lambda b: [{"summary": [pack(func(b))]}], "summary BINARY"
        )

    summaries = aggregate_partitions(rows, summarise)
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = ceil(n_partitions / _FAN_IN)
        summaries = aggregate_partitions(
            summaries.repartition(n_partitions), merge_summaries
        )
    return merge_summaries(summaries.toArrow().to_batches())


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialise a table to zstd-compressed Arrow IPC bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def unpack(value: pa.BinaryScalar) -> pa.Table:
    """Deserialise a table written by :func:`pack`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_buffer(), options=options).read_all()
