"""Parse messages into posts and serialize them back, for batch and streaming DataFrames.

The parsers preserve every row and input column, and add the parsed fields.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.payloads import (
    parse_creation_time,
    decode_payload,
    encode_json,
    epoch_time,
    finalize_parsed_json,
    parse_json_first_pass,
    parse_iso_timestamp,
)

_STRING_FIELDS = {
    "id": "STRING",
    "user": "STRING",
    "text": "STRING",
    "platform": "STRING",
}

POST_FIELDS = {**_STRING_FIELDS, "timestamp": "DOUBLE"}
TIMED_POST_FIELDS = {**_STRING_FIELDS, "timestamp": "VARIANT", "created_at": "STRING"}
SCORED_POST_FIELDS = {
    **_STRING_FIELDS,
    "timestamp": "VARIANT",
    "sentiment_score": "DOUBLE",
    "processed_at": "STRING",
}


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    Wrapping it in a generator evaluates it once. With a plain projection, predicate pushdown
    would duplicate the expression in every downstream filter on one of its fields.
    """
    return rows.select("*", F.inline(F.array(struct)))


def parse_json_fields(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse ``fields`` from the JSON object in ``value`` into columns and add a ``readable`` flag.

    Each step is a separate projection so that it uses codegen. Inside the generator that expands
    the fields, it would be interpreted.
    """
    for name, expr in _build_parsing_expressions(tuple(fields.items())).items():
        messages = messages.withColumn(name, expr)
    return expand_struct(messages.drop("_json", "_parsed"), F.col("_fields")).drop(
        "_fields"
    )


def parse_posts(messages: DataFrame) -> DataFrame:
    """Parse the five standard post fields, leaving ``timestamp`` as the raw JSON number."""
    return parse_json_fields(messages, POST_FIELDS)


def normalize_event_time(messages: DataFrame, unit: str = "ms") -> DataFrame:
    """Parse all three post formats, adding a typed ``timestamp`` and its ``time_source``.

    An epoch in ``unit``, quoted or not, takes precedence over ``created_at``. The unit is never
    inferred. A message with no valid event time gets a null timestamp and the source ``none``.
    """
    candidates = F.struct(
        epoch_time(F.col("timestamp"), unit).alias("_epoch"),
        parse_creation_time(F.col("created_at")).alias("_created"),
    )
    time_source = (
        F.when(F.isnotnull("_epoch"), "epoch")
        .when(F.isnotnull("_created"), "created_at")
        .otherwise("none")
    )
    return (
        expand_struct(parse_json_fields(messages, TIMED_POST_FIELDS), candidates)
        .withColumns(
            {"timestamp": F.coalesce("_epoch", "_created"), "time_source": time_source}
        )
        .drop("created_at", "_epoch", "_created")
    )


def parse_scored_posts(messages: DataFrame) -> DataFrame:
    """Parse messages from the scored topic into typed posts, without applying defaults."""
    return parse_json_fields(messages, SCORED_POST_FIELDS).withColumns(
        {
            "timestamp": epoch_time(F.col("timestamp"), quoted=False),
            "processed_at": parse_iso_timestamp(F.col("processed_at")),
        }
    )


def stamp_processed_at(rows: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``processed_at``. On a stream this is the micro-batch time, stable across retries."""
    return rows.withColumn(
        "processed_at", F.current_timestamp() if clock is None else clock
    )


def encode_posts(posts: DataFrame) -> DataFrame:
    """Serialize posts for the input topic, with the timestamp as quoted epoch milliseconds."""
    epoch = F.unix_millis("timestamp").cast("string").alias("timestamp")
    return posts.select(
        encode_json("id", epoch, "user", "text", "platform").alias("value")
    )


def encode_scored_posts(posts: DataFrame) -> DataFrame:
    """Serialize scored posts for the output topic, to be read by :func:`parse_scored_posts`."""
    epoch = F.unix_millis("timestamp").alias("timestamp")
    payload = encode_json(*_STRING_FIELDS, epoch, "sentiment_score", "processed_at")
    return posts.select(payload.alias("value"))


@cache
def _build_parsing_expressions(
    fields: tuple[tuple[str, str], ...],
) -> dict[str, Column]:
    """Build the parsing expressions. Cached, as this is slower than parsing a small batch."""
    return {
        "_json": decode_payload(F.col("value")),
        "_parsed": parse_json_first_pass(F.col("_json"), dict(fields)),
        "_fields": finalize_parsed_json(F.col("_json"), F.col("_parsed"), dict(fields)),
    }
