"""Recover intact posts from quarantined messages with malformed payloads.

Unlike the ingestion jobs, recovery applies heuristics, and records which ones each post needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.payloads import (
    parse_creation_time,
    decode_payload,
    epoch_time,
    parse_json,
)
from moodwire.operators.parsing import TIMED_POST_FIELDS, expand_struct
from moodwire.schemas import POST_COLUMNS, REQUIRED_COLUMNS


def recover_posts(rejected: DataFrame) -> DataFrame:
    """Recover complete posts from rejected messages, listing the ``repairs`` applied.

    ``unwrapped``         the object was sent inside a JSON string or a one-element array
    ``capitals``          a key was sent in uppercase
    ``microseconds``      the epoch is too large for milliseconds but valid as microseconds
    ``publication_time``  there is no valid event time, so ``published_at`` is the fallback
    """
    payload = decode_payload(F.col("value"))
    unwrapped = _unwrap_json(payload)
    json = F.coalesce(unwrapped, payload)
    uppercase_fields = {
        key.upper(): data_type for key, data_type in TIMED_POST_FIELDS.items()
    }
    parse_results = F.struct(
        unwrapped.isNotNull().alias("_unwrapped"),
        parse_json(json, TIMED_POST_FIELDS).alias("_plain"),
        parse_json(json, uppercase_fields).alias("_capitals"),
    )
    parsed = F.col("_plain")
    parsed_upper = F.col("_capitals")
    fields = {
        key: F.coalesce(parsed[key], parsed_upper[key.upper()])
        for key in TIMED_POST_FIELDS
    }
    event_time = F.coalesce(
        epoch_time(fields["timestamp"]), parse_creation_time(fields["created_at"])
    )
    time_from_micros = epoch_time(fields["timestamp"], "us")
    repairs = {
        "unwrapped": F.col("_unwrapped"),
        "capitals": F.greatest(
            *(parsed[key].isNull() & fields[key].isNotNull() for key in fields)
        ),
        "microseconds": event_time.isNull() & time_from_micros.isNotNull(),
        "publication_time": event_time.isNull() & time_from_micros.isNull(),
    }
    posts = expand_struct(rejected, parse_results).select(
        *rejected.drop(
            "value", "readable", "reason", "missing_fields", *POST_COLUMNS
        ).columns,
        *(fields[key].alias(key) for key in ("id", "user", "text", "platform")),
        F.coalesce(event_time, time_from_micros, "published_at").alias("timestamp"),
        F.concat_ws(
            ",", *(F.when(applied, name) for name, applied in repairs.items())
        ).alias("repairs"),
    )
    return posts.dropna(subset=list(REQUIRED_COLUMNS))


def _unwrap_json(json: Column) -> Column:
    """Return the content of a JSON string or single-element array, or null for anything else."""
    json_array = F.when(
        json.rlike(r'\A\s*"'), F.concat(F.lit("["), json, F.lit("]"))
    ).otherwise(json)
    return F.when(
        F.json_array_length(json_array) == 1, F.get_json_object(json_array, "$[0]")
    )
