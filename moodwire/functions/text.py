"""Extract tokens, sentences, hashtags and previews from post text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bodies of two regex character classes. Java matches an explicitly enumerated class with a single
# table lookup, several times faster than a union of ranges or named classes.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"
PUNCTUATION = re.escape(string.punctuation)

_TOKEN = f"[^{WHITESPACE_CHARS}{PUNCTUATION}][^{WHITESPACE_CHARS}]*[^{WHITESPACE_CHARS}{PUNCTUATION}]"
_SENTENCE_BREAK = rf"\n|[{WHITESPACE_CHARS}](?<=[.!?][{WHITESPACE_CHARS}])"
_HASHTAG = rf"#(?<![^{WHITESPACE_CHARS}]#)([\p{{L}}\p{{Nd}}_]+)"


def tokens(text: Column | str) -> Column:
    """Split on ASCII whitespace, strip outer ASCII punctuation and drop single-character tokens."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def lowercase_array(strings: Column) -> Column:
    """Lowercase every element of an array."""
    return F.transform(strings, lambda element: F.lower(element))


def words(text: Column | str) -> Column:
    """Return the text's tokens, lowercased to match lexicon entries."""
    return lowercase_array(tokens(text))


def is_capitals(token: Column) -> Column:
    """Check whether the token has cased letters and all of them are uppercase."""
    return (token != F.lower(token)) & (token == F.upper(token))


def sentences(text: Column | str) -> Column:
    """Split on newlines and after sentence-ending punctuation, dropping segments with no tokens."""
    segments = F.split(F.coalesce(text, F.lit("")), _SENTENCE_BREAK)
    return F.filter(segments, lambda segment: segment.rlike(_TOKEN))


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags, ignoring any ``#`` inside a word or URL."""
    return F.array_distinct(
        lowercase_array(F.regexp_extract_all(text, F.lit(_HASHTAG), 1))
    )


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return ~F.coalesce(text, F.lit("")).rlike(f"[^{WHITESPACE_CHARS}]")


def text_preview(
    text: Column | str, width: int = 50, always_ellipsis: bool = False
) -> Column:
    """Return the first ``width`` characters, adding "..." if truncated or ``always_ellipsis``."""
    suffix = F.when((F.length(text) > width) | F.lit(always_ellipsis), "...").otherwise(
        ""
    )
    return F.concat(F.substring(text, 1, width), suffix)
