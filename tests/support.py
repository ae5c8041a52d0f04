"""Helpers for building small tables and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire import schemas
from moodwire.sources.datasets import TABLE_SCHEMAS

START = datetime(2025, 6, 10, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def create_arrow_table(rows, schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema).toNullable())
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return SparkSession.active().createDataFrame(create_arrow_table(rows, schema))


def post(
    id="p", user="ann", text="", platform=None, time=0.0, score=0.0, processed=None
):
    """Build a stored post row; ``time`` and ``processed`` are seconds after ``START``."""
    return (
        id,
        user,
        text,
        platform,
        at(time),
        score,
        at(time if processed is None else processed),
    )


def posts(*rows) -> DataFrame:
    return create_df(rows, schemas.STORED_POST_SCHEMA)


def payload(id="p", user="ann", text="good", time=0.0, **overrides) -> bytes:
    """Build a JSON message payload, which is valid unless a required field is set to None."""
    fields = {
        "id": id,
        "user": user,
        "text": text,
        "timestamp": at(time).timestamp() * 1000,
    }
    return json.dumps(fields | overrides).encode()


def messages(*payloads, first_offset=0, partition=0) -> DataFrame:
    """Create a DataFrame of topic messages at consecutive offsets, published one second apart."""
    records = enumerate(payloads, first_offset)
    return create_df(
        [(partition, offset, at(offset), value) for offset, value in records],
        schemas.TOPIC_MESSAGE_SCHEMA,
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as deterministically sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = []
    for name in columns or table.column_names:
        column = table[name]
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        values.append(column.to_pylist())
    return sorted(zip(*values, strict=True), key=_row_sort_key)


def column(df: DataFrame, name: str) -> list:
    return [row[0] for row in rows(df, name)]


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, tolerating float error from summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        (i, value) for i, value in enumerate(row) if not isinstance(value, float | None)
    ]
    rounded_floats = [
        (i, round(value, 7)) for i, value in enumerate(row) if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted
