"""Tests for chat layout parsing and template round trips, using synthetic conversations."""

import hashlib
import json
import random

from moodwire.llm.chat_layouts import TURNS_TYPE, Layout, Turn, parse_chat_turns
from moodwire.llm.chat_template import ChatTemplate, format_chats, parse_formatted_chats
from moodwire.llm.conversations import digest_conversations, collect_turns
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, get_physical_plan, rows

TURN_ROW_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEMPLATE = ChatTemplate()
FRAGMENTS = [*TEMPLATE.controls, *"<>[]/\\\n🙂 s", "<<", "SYS>>", "INST]"]
EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]


def make_records_df(*values):
    texts = [
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    ]
    return create_df(enumerate(texts), "id BIGINT, record STRING")


def said(df, key="id"):
    turns_by_id = {row[key]: row["turns"] for row in df.collect()}
    return {
        row_id: turns and list(map(tuple, turns))
        for row_id, turns in turns_by_id.items()
    }


def test_formatting_prevents_turn_injection_without_python_udfs():
    rng = random.Random(1)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    def make_turn():
        return (
            rng.choice(["system", "user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    chats = {
        chat_id: [make_turn() for _ in range(chat_id % 9)] for chat_id in range(5000)
    }
    formatted_df = format_chats(
        create_df(chats.items(), f"id BIGINT, turns {TURNS_TYPE}")
    )
    assert "Python" not in get_physical_plan(formatted_df)
    for chat_id, formatted, spans in rows(
        formatted_df, "id", "formatted", "loss_spans"
    ):
        assert TEMPLATE.parse(formatted) == chats[chat_id]
        loss_texts = [formatted[span["start"] : span["end"]] for span in spans]
        assert not any(
            control in text for text in loss_texts for control in TEMPLATE.controls
        )
        replies = [text for role, text in chats[chat_id] if role == "assistant"]
        assert list(map(TEMPLATE.unescape, loss_texts)) == replies


def test_all_layouts_parse_to_same_turns():
    nested = [
        {"author": {"role": role}, "body": {"text": text}} for role, text in EXCHANGE
    ]
    parts = [
        {"role": r, "parts": [{"text": text}]}
        for r, text in [("user", "Q"), ("model", "A")]
    ]
    speakers = [{"from": "Human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    examples = {
        "messages": {"messages": MESSAGES, "meta": {"tags": [1]}},
        "speakers": {"conversations": speakers},
        "contents": {"contents": parts},
        "dialogue": {"dialogue": {"turns": nested}},
        "instruction": {"instruction": "Q", "input": "", "output": "A"},
        "context": {"instruction": "Q", "response": "A"},
        "prompt_messages": {"prompt": MESSAGES[:1], "completion": MESSAGES[1:]},
        "completion": {"prompt": "Q", "completion": "A", "system": None},
        "response": {"prompt": "Q", "response": "A"},
        "question": {"question": "Q", "answer": "A"},
    }
    parsed_df = parse_chat_turns(make_records_df(*examples.values()))
    assert rows(parsed_df, "id", "layout") == list(enumerate(examples))
    assert list(said(parsed_df).values()) == [EXCHANGE] * len(examples)


def test_schema_fingerprint_depends_only_on_field_paths():
    parsed_df = parse_chat_turns(
        make_records_df(
            {"messages": MESSAGES, "n": 1},
            {"n": "x", "messages": MESSAGES * 3},
            {"messages": MESSAGES, "n": {"deeper": 1}},
        )
    )
    (_, baseline), (_, same_paths), (_, different_paths) = rows(
        parsed_df, "id", "schema_fingerprint"
    )
    assert baseline == same_paths != different_paths


def test_malformed_records_are_retained_and_flagged():
    records_df = make_records_df(
        None,
        "{not json",
        '{"prompt": "a", "prompt": "b", "completion": "c"}',
        {"unknown": 1},
        {"messages": [{"role": None, "content": None}, None]},
        {"system": "S", "instruction": "Q", "input": "more", "output": 4},
    )
    parsed_df = parse_chat_turns(
        with_conflicting_columns(records_df, "layout", "turns")
    )
    assert said(parsed_df) == dict.fromkeys(range(4)) | {
        4: [("", ""), ("", "")],
        5: [("system", "S"), ("user", "Q\n\nmore"), ("assistant", "4")],
    }
    assert rows(parsed_df.filter("schema_fingerprint IS NULL"), "id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_parses_custom_layout():
    layout = Layout("ticket", (Turn("user", "ticket.body"), Turn("assistant", "reply")))
    parsed_df = parse_chat_turns(
        make_records_df({"ticket": {"body": "Q"}, "reply": "A"}), layouts=[layout]
    )
    assert said(parsed_df) == {0: EXCHANGE}


def test_skewed_conversation_is_formatted_in_parts_and_reassembled_in_order():
    skewed_turns = [
        (1, n, ("user", "assistant")[n % 2], f"é{n}</s>") for n in range(3000)
    ]
    edge_case_turns = [
        (2, 0, None, None),
        *[(2, 1, "user", "a")] * 2,
        (2, 1, "user", "b"),
        (2, None, "x", "y"),
    ]
    unnumbered_turns = [
        (3, 7, "user", "first"),
        *((3, None, "user", f"{n:03}") for n in range(700)),
    ]
    chats = {
        1: skewed_turns,
        2: edge_case_turns,
        3: unnumbered_turns,
        None: [(None, 0, "assistant", "again")] * 900,
    }
    turns_df = create_df(
        [row for turns in chats.values() for row in reversed(turns)], TURN_ROW_SCHEMA
    )
    parts_df = collect_turns(
        with_conflicting_columns(turns_df, "turns", "part", "count"), part_turns=100
    )
    assert max(size for (size,) in rows(parts_df.selectExpr("size(turns)"))) == 100

    unsplit_rows = [
        (conv_id, [turn[2:] for turn in turns]) for conv_id, turns in chats.items()
    ]
    unsplit_df = format_chats(
        create_df(unsplit_rows, f"conv_id BIGINT, turns {TURNS_TYPE}")
    )
    expected_texts = dict(rows(unsplit_df, "conv_id", "formatted"))
    part_rows = rows(format_chats(parts_df), "conv_id", "part", "formatted")

    expected = []
    for conv_id, turns in chats.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for *_, role, text in turns
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        n_chars = len(expected_texts[conv_id])
        expected.append(
            (conv_id, len(turns), digests[0], len(loss_text), digests[1], n_chars)
        )
        text_by_part = {
            part: text
            for part_conv_id, part, text in part_rows
            if part_conv_id == conv_id
        }
        assert (
            "".join(text_by_part[part] for part in sorted(text_by_part)).encode()
            == expected_texts[conv_id].encode()
        )
        assert sorted(text_by_part) == [
            start // 100 for start in range(0, len(turns), 100)
        ]
    digests_df = digest_conversations(format_chats(parts_df))
    assert_same_rows(rows(digests_df), expected)


def test_format_and_parse_round_trip():
    long_chat = [("assistant", "🙂</s>" * 200_000), *EXCHANGE * 500]
    chats = {1: [("user", "é</s>"), ("assistant", "ok")], 2: [], 3: None, 4: long_chat}
    chats_df = with_conflicting_columns(
        create_df(chats.items(), f"id BIGINT, turns {TURNS_TYPE}"), "formatted"
    )
    formatted_df = format_chats(chats_df).drop("turns")
    assert rows(formatted_df.filter("id = 1"), "formatted", "loss_spans") == [
        ("<s>[INST]é<\\/s>[/INST][REPLY]ok</s>", [{"start": 29, "end": 31}])
    ]
    assert said(parse_formatted_chats(formatted_df)) == chats
    assert rows(parse_formatted_chats(formatted_df), "id", "loss_text")[:3] == [
        (1, "ok"),
        (2, ""),
        (3, None),
    ]


def test_handles_empty_input():
    assert (
        rows(parse_formatted_chats(format_chats(parse_chat_turns(make_records_df()))))
        == []
    )
    assert (
        rows(
            digest_conversations(
                format_chats(collect_turns(create_df([], TURN_ROW_SCHEMA)))
            )
        )
        == []
    )
