"""Formatting of the scored topic for the live feed viewer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from moodwire.functions.labels import FEED_TAGS, format_feed_line, sentiment_label
from moodwire.functions.text import text_preview
from moodwire.operators.parsing import parse_scored_posts

VIEWER_DEFAULTS = {"sentiment_score": 0.0, "user": "unknown", "text": ""}


def fill_defaults(posts: DataFrame) -> DataFrame:
    """Fill null scores, authors and texts with display defaults."""
    return posts.fillna(VIEWER_DEFAULTS)


def get_viewable_posts(messages: DataFrame) -> DataFrame:
    """Return the scored topic's readable messages, with defaults filled in and a ``label``."""
    posts = fill_defaults(parse_scored_posts(messages).filter("readable"))
    return posts.withColumn("label", sentiment_label())


def format_feed_lines(
    messages: DataFrame, tags: Mapping[str, str] = FEED_TAGS
) -> DataFrame:
    """Return viewable posts with their ``preview`` and the aligned ``line`` to print."""
    line = format_feed_line("sentiment_score", "user", "text", tags)
    return get_viewable_posts(messages).withColumns(
        {"preview": text_preview("text"), "line": line}
    )
