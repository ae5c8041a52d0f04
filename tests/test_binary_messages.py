"""Tests for Protocol Buffers payloads, using hand-encoded bytes and synthetic corruption."""

import pytest

from moodwire.operators.binary_messages import (
    Field,
    check_binary_messages,
    encode_binary,
)
from moodwire.operators.validation import filter_accepted, filter_rejected
from moodwire.schemas import POST_COLUMNS
from tests.support import column, create_df, messages, post, posts, rows

pytest.importorskip("google.protobuf")

# Encodes id="a", user="", text="hi" and timestamp=5.
COMPLETE_MESSAGE = b"\x0a\x01a\x12\x00\x1a\x02hi\x28\x05"


def test_posts_round_trip_through_encoding_and_validation():
    posts_df = posts(
        post(text="é\n😀", platform="chat", time=1.5), post(id="", user="")
    )
    validated_df = check_binary_messages(
        posts_df.select(encode_binary().alias("value"))
    )
    assert rows(filter_accepted(validated_df), *POST_COLUMNS) == rows(
        posts_df, *POST_COLUMNS
    )


def test_rejects_messages_that_violate_schema():
    with_unknown_field = COMPLETE_MESSAGE + b"\x48\x01"
    with_numeric_id = b"\x08\x07" + COMPLETE_MESSAGE[3:]
    invalid_utf8 = COMPLETE_MESSAGE.replace(b"hi", b"h\xe9")
    incomplete = [COMPLETE_MESSAGE[:-2], with_numeric_id, b""]
    unreadable = [COMPLETE_MESSAGE[:-3], invalid_utf8, b'{"id": "a"}', None]
    validated_df = check_binary_messages(
        messages(COMPLETE_MESSAGE, with_unknown_field, *incomplete, *unreadable)
    )
    assert column(filter_accepted(validated_df), "topic_offset") == [0, 1]
    assert rows(
        filter_rejected(validated_df), "topic_offset", "reason", "missing_fields"
    ) == [
        (2, "incomplete", "timestamp"),
        (3, "incomplete", "id"),
        (4, "incomplete", "id,user,text,timestamp"),
        *((offset, "unreadable", "id,user,text,timestamp") for offset in range(5, 9)),
    ]


def test_supports_custom_schema():
    schema = [Field(1, "likes", "int64", True), Field(7, "reply", "bool", False)]
    input_df = create_df([(0, None), (None, True)], "likes BIGINT, reply BOOLEAN")
    validated_df = check_binary_messages(
        input_df.select(encode_binary(schema).alias("value")), schema
    )
    actual = rows(validated_df, "missing_fields", "likes", "reply")
    assert actual == [("", 0, None), ("likes", None, True)]
