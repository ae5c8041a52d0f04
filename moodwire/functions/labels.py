"""Column expressions that map sentiment scores to labels and format live feed lines."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.text import text_preview

LABELS = ("negative", "neutral", "positive")

# Scores with an absolute value at or below this threshold are neutral.
NEUTRAL_THRESHOLD = 0.05

# Live feed display tag for each label, padded to a fixed width.
FEED_TAGS = {
    "positive": "🟢 POSITIVO",
    "negative": "🔴 NEGATIVO",
    "neutral": "⚪ NEUTRO  ",
}

_NAME_WIDTH = 15


def is_positive(
    score: Column | str = "sentiment_score",
    threshold: Column | float = NEUTRAL_THRESHOLD,
) -> Column:
    """Return whether the score exceeds ``threshold``, excluding NaN, which Spark sorts highest."""
    return F.nanvl(score, F.lit(0.0)) > threshold


def is_negative(
    score: Column | str = "sentiment_score",
    threshold: Column | float = NEUTRAL_THRESHOLD,
) -> Column:
    """Return whether the score is below ``-threshold``."""
    return (F.col(score) if isinstance(score, str) else score) < -threshold


def sentiment_label(
    score: Column | str = "sentiment_score",
    threshold: Column | float = NEUTRAL_THRESHOLD,
) -> Column:
    """Label a score as ``positive``, ``negative`` or ``neutral``.

    Null, NaN and scores exactly at either threshold boundary are neutral.
    """
    return (
        F.when(is_positive(score, threshold), "positive")
        .when(is_negative(score, threshold), "negative")
        .otherwise("neutral")
    )


def format_feed_line(
    score: Column | str,
    user: Column | str,
    text: Column | str,
    tags: Mapping[str, str] = FEED_TAGS,
) -> Column:
    """Format the tag, score, user and preview as aligned columns. Names are never truncated."""
    tag_map = F.create_map(*(F.lit(item) for pair in tags.items() for item in pair))
    return F.format_string(
        "%s | Score: %7.4f | User: %s | %s",
        tag_map[sentiment_label(score)],
        score,
        F.rpad(user, F.greatest(F.length(user), F.lit(_NAME_WIDTH)), " "),
        text_preview(text),
    )
