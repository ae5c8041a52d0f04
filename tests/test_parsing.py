"""Reading and writing payloads. The damaged ones here are made up for the tests."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from moodwire.operators import parsing, quality, validation
from moodwire.schemas import POST_COLUMNS, STORED_COLUMNS
from tests.support import at, column, messages, payload, post, posts, rows

NULL_ROW = (None,) * 5


def collect_in_offset_order(df, *columns):
    return [
        row[1:]
        for row in sorted(rows(df, "topic_offset", *columns), key=lambda r: r[0])
    ]


def test_invalid_field_preserves_other_fields_and_malformed_payload_yields_null_row():
    cases = {
        b'{"id":"a","timestamp":1765116479000,"text":"x"}': (
            "a",
            None,
            "x",
            None,
            1765116479000.0,
        ),
        b'{"timestamp":"1765116479000","user":" U","platform":""}': (
            None,
            " U",
            None,
            "",
            None,
        ),
        b'{"id":7,"text":{"b": 1, "a": [true]}}': (
            "7",
            None,
            '{"b":1,"a":[true]}',
            None,
            None,
        ),
        b'{"id":"a","id":"b","timestamp":1,"timestamp":"x"}': ("b", *NULL_ROW[1:]),
        b'{"id":"a","timestamp":true,"client":{"user":"no"}}': ("a", *NULL_ROW[1:]),
        b'{\n "id": "z\xe9l", "_unparsed": "x"\n}': ("z�l", *NULL_ROW[1:]),
        **dict.fromkeys(
            [b'{"ID":"a"}', b'{"id":"a","text":', b'{"id":"a","x":[}'], NULL_ROW
        ),
        **dict.fromkeys([b"junk", b"null", b'[{"id":"a"}]', b"", None], NULL_ROW),
    }
    assert collect_in_offset_order(
        parsing.parse_posts(messages(*cases)), *POST_COLUMNS
    ) == list(cases.values())


def test_nested_duplicate_key_invalidates_only_its_own_field():
    messages_df = messages(
        b'{"id":"a","user":"u","text":"t","timestamp":{"x":1,"x":2},"sentiment_score":0.5,'
        b'"created_at":"2025-06-10 10:00:00"}',
        b'{"id":"b","timestamp":1749513600000,"sentiment_score":[{"x":1,"x":2}]}',
    )
    assert collect_in_offset_order(parsing.parse_posts(messages_df), *POST_COLUMNS)[
        0
    ] == ("a", "u", "t", None, None)
    event_times = collect_in_offset_order(
        parsing.normalize_event_time(messages_df), "timestamp", "time_source"
    )
    assert event_times[0] == (at(36_000), "created_at")
    scored_rows = collect_in_offset_order(
        parsing.parse_scored_posts(messages_df),
        "readable",
        "timestamp",
        "sentiment_score",
    )
    assert scored_rows == [(True, None, 0.5), (True, at(0), None)]


def test_number_in_string_field_is_preserved_verbatim():
    nested_json = r'{"a":[-1.50,2E3],"\"7":"0.5"}'
    cases = {
        b'{"id":12345678.5,"user":0.0001,"timestamp":5}': (
            "12345678.5",
            "0.0001",
            None,
            None,
            5.0,
        ),
        rb'{"id": {"a": [-1.50, 2E3], "\"7": "0.5"}, "timestamp": "5"}': (
            nested_json,
            *NULL_ROW[1:],
        ),
        b'{"id":"1.0E7","user":"[2.50]","text":1e999}': (
            "1.0E7",
            "[2.50]",
            "1e999",
            None,
            None,
        ),
        b'{"id":1.5,2:3}': NULL_ROW,
    }
    assert collect_in_offset_order(
        parsing.parse_posts(messages(*cases)), *POST_COLUMNS
    ) == list(cases.values())


def test_fractional_epoch_is_truncated():
    messages_df = messages(
        b'{"timestamp":1749513600000.99999}', b'{"timestamp":1.7495136e12}'
    )
    assert column(parsing.normalize_event_time(messages_df), "timestamp") == [at(0)] * 2
    assert column(parsing.parse_scored_posts(messages_df), "timestamp") == [at(0)] * 2


def test_event_time_prefers_valid_epoch_and_does_not_infer_unit():
    created_at = "2025-03-09 02:30:00"
    epoch_ts = datetime(2025, 12, 7, 14, 7, 59, 0, UTC)
    created_ts = datetime(2025, 3, 9, 2, 30, 0, 0, UTC)
    cases = [
        ({"timestamp": 1765116479000.9, "created_at": created_at}, epoch_ts, "epoch"),
        ({"timestamp": "01765116479000"}, epoch_ts, "epoch"),
        ({"timestamp": 86400}, datetime(1970, 1, 1, 0, 1, 26, 400000, UTC), "epoch"),
        (
            {"timestamp": 253402300799999},
            datetime(9999, 12, 31, 23, 59, 59, 999000, UTC),
            "epoch",
        ),
        (
            {"timestamp": 253402300800000, "created_at": created_at},
            created_ts,
            "created_at",
        ),
        (
            {"created_at": f"{created_at}.5"},
            created_ts.replace(microsecond=500000),
            "created_at",
        ),
        *(
            ({"timestamp": invalid}, None, "none")
            for invalid in (-0.5, "1.5", "+1", "1\n", "١", "9" * 400)
        ),
        ({"created_at": "2025-02-29 00:00:00"}, None, "none"),
        ({"created_at": "2025-01-01 24:00:00"}, None, "none"),
        ({"created_at": "2025-01-01 23:59:60"}, None, "none"),
    ]
    normalized_df = parsing.normalize_event_time(
        messages(*(json.dumps(c[0]).encode() for c in cases))
    )
    assert collect_in_offset_order(normalized_df, "timestamp", "time_source") == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize(
    ("unit", "per_second"), [("s", 1), ("ms", 1000), ("us", 10**6)]
)
def test_epoch_unit_is_configurable(unit, per_second):
    messages_df = messages(payload(timestamp=int(at(5).timestamp()) * per_second))
    assert column(parsing.normalize_event_time(messages_df, unit), "timestamp") == [
        at(5)
    ]


def test_each_message_is_accepted_or_rejected_with_raw_payload():
    values = [
        payload(user="", text=" "),
        payload(user=None, timestamp=None),
        b"{}",
        b"\xff",
        None,
    ]
    validated_df = validation.check_messages(messages(*values))
    assert column(validation.filter_accepted(validated_df), "topic_offset") == [0]
    assert collect_in_offset_order(
        validation.filter_rejected(validated_df), "reason", "missing_fields", "value"
    ) == [
        ("incomplete", "user,timestamp", values[1]),
        ("incomplete", "id,user,text,timestamp", b"{}"),
        ("unreadable", "id,user,text,timestamp", b"\xff"),
        ("unreadable", "id,user,text,timestamp", None),
    ]


def test_schema_drift_uses_last_duplicate_key_and_ignores_nested_keys():
    messages_df = messages(
        rb'{"a": 1, "a": "t\"", "": {"k": 1, "k": 2}, "\\": "[", "n": -1}', b"{}", b"{"
    )
    assert rows(
        quality.detect_schema_drift(messages_df), "field", "json_type", "share"
    ) == [
        ("", "object", 0.5),
        ("\\", "string", 0.5),
        ("a", "string", 0.5),
        ("n", "number", 0.5),
    ]


def test_heavily_escaped_payload_is_parsed_without_truncation():
    text = '"é\n' * 100_000
    messages_df = messages(payload(text=text))
    assert column(parsing.parse_posts(messages_df), "text") == [text]
    assert ("text", "string") in rows(
        quality.detect_schema_drift(messages_df), "field", "json_type"
    )


def test_encoded_post_is_single_line_with_exactly_the_documented_keys():
    text = 'a "b"\\ \r\n😀'
    (value,) = column(
        parsing.encode_posts(posts(post(text=text, time=0.0019))), "value"
    )
    assert b"\n" not in value
    expected = {"id": "p", "timestamp": "1749513600001", "user": "ann", "text": text}
    assert json.loads(value) == expected | {"platform": None}


def test_scored_post_serialization_round_trip():
    scored_df = posts(
        post(text="é\t😀", platform="chat", time=1.5, score=0.0001, processed=20.25)
    )
    encoded_df = parsing.encode_scored_posts(scored_df)
    assert (
        json.loads(column(encoded_df, "value")[0])["processed_at"]
        == "2025-06-10T00:00:20.250Z"
    )
    assert rows(parsing.parse_scored_posts(encoded_df), *STORED_COLUMNS) == rows(
        scored_df
    )


def test_processed_at_uses_injected_clock():
    result_df = parsing.stamp_processed_at(messages(b"", b""), clock=F.lit(at(9)))
    assert column(result_df, "processed_at") == [at(9), at(9)]
