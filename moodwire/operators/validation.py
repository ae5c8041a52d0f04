"""Validation of messages against the warehouse table's required columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.parsing import normalize_event_time
from moodwire.schemas import REQUIRED_COLUMNS


def check_required(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Add ``missing_fields``, a comma-separated list of the ``columns`` that are null."""
    missing = (F.when(df[name].isNull(), name) for name in columns)
    return df.withColumn("missing_fields", F.concat_ws(",", *missing))


def check_messages(messages: DataFrame) -> DataFrame:
    """Parse messages with any payload schema and record their missing required fields."""
    return check_required(normalize_event_time(messages).drop("time_source"))


def filter_accepted(checked_df: DataFrame) -> DataFrame:
    """Return the posts that have all required fields. Empty strings count as present."""
    return checked_df.filter(F.col("missing_fields") == "").drop(
        "value", "readable", "missing_fields"
    )


def filter_rejected(checked_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and a quarantine ``reason``."""
    reason = F.when(F.col("readable"), "incomplete").otherwise("unreadable")
    return checked_df.filter(F.col("missing_fields") != "").withColumn("reason", reason)


def parse_valid_posts(messages: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of messages and return the valid posts."""
    return filter_accepted(check_messages(messages))
