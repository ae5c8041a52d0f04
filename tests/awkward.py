"""Small edge-case tables with many ties, duplicates, boundary values and malformed records.

All posts, names and corrupted payloads are synthetic test data.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from moodwire.sources.datasets import TABLE_SCHEMAS
from tests.support import create_arrow_table, at

DAY = 86_400

LEXICON = [
    *(("love", "valence", 3.0), ("amazing", "valence", 2.5), ("good", "valence", 2.0)),
    *(
        ("fast", "valence", 1.0),
        ("borderline", "valence", 0.194),
        ("meh", "valence", 0.1),
    ),
    *(("plain", "valence", 0.0), ("slow", "valence", -1.0), ("bad", "valence", -2.5)),
    *(("hate", "valence", -3.0), ("naïve", "valence", -0.8), ("bomb", "valence", -2.2)),
    *((":)", "valence", 1.7), ("top notch", "valence", 2.4), ("kind", "valence", 2.4)),
    *(("kiss", "valence", 1.8), ("death", "valence", -2.9), ("yeah", "valence", 1.2)),
    *(("very", "booster", 0.293), ("slightly", "booster", -0.293)),
    *(("not", "negator", 0.0), ("never", "negator", 0.0)),
]

PIECES = [
    *(term for term, _, _ in LEXICON),
    *"GOOD BAD VERY Never NAÏVE PLAIN but BUT but, isn't ISN'T isn’t I a the so this least".split(),
    *"at of right good! bad?? (good) good... 'meh' ! ? ?? !!! 10/10 😀 😀😀 zork ZORK blit".split(),
    *(
        "#tag",
        "#Tag",
        "#é_1",
        "x#no",
        "##no",
        "#",
        "the bomb",
        "kiss of death",
        "kind of",
    ),
]
SEPARATORS = [" "] * 12 + ["  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "\xa0", ". ", "! "]

_USERS = ["ann"] * 6 + [
    "Ann",
    "ann ",
    "",
    " ",
    "bob",
    "cyd",
    "😀é",
    "a_name_longer_than_fifteen",
]
_PLATFORMS = ["forum"] * 4 + [None, None, "", "Forum", "chat"]
_SCORES = [
    -1.0,
    -0.9,
    -0.5,
    -0.5,
    -0.3,
    -0.0501,
    -0.05,
    0.0,
    0.0001,
    0.05,
    0.0501,
    0.3,
    0.7,
    1.0,
]
_LAGS = [
    0,
    0.000001,
    1.9,
    -1.9,
    10,
    29.999,
    30,
    60,
    119,
    120,
    1800,
    3600,
    -7200,
    9 * DAY,
]
_BATCH_GAPS = [15, 15, 15, 30, 60, 61, 300, 1800, 1800.000001, 3600, DAY]
_MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"{}",
        b"null",
        b"17",
        b'"text"',
        b"junk",
        b"\x00\xff\x88",
        b"{",
    ),
    *(
        b'[{"id": "a"}]',
        b'{"id": "a", "text":',
        b'{"id": "a", "text": "cut',
        b'{"ID": "a"}',
    ),
    b'[{"ID": "a", "USER": "u", "TEXT": "good", "TIMESTAMP": 1749513605000123}]',
    json.dumps('{"id": "a", "user": "u", "text": "bad", "timestamp": "5"}').encode(),
    b'{"id": "bytes", "user": "u", "text": "z\xe9l \xe2\x82 good", "timestamp": 5}',
]


def text(rng: random.Random) -> str:
    fragments = rng.choices(PIECES, k=rng.choice([0, 1, 2, 3, 5, 8, 13, 40]))
    return "".join(fragment + rng.choice(SEPARATORS) for fragment in fragments)


def generate_tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    posts = _generate_stored_posts(rng)
    deliveries = [
        (n, at(rng.randrange(40) * 600), _generate_payload(rng, posts))
        for n in range(80)
    ]
    lines = [
        "term\tweight",
        "",
        " \t1",
        "good\t2",
        "GOOD\t+1.5\r",
        " zork \t -1.25 \tnote",
    ]
    lines += [
        "very\t0.293",
        "blit\t1e3",
        "blit\t.5",
        "blit 2",
        "bad\t-2.50",
        '"a\t1',
        "ÉTÉ\t1",
    ]
    return {
        "stored_posts": posts,
        "raw_messages": _generate_topic_messages(
            rng, lambda: _generate_payload(rng, posts)
        ),
        "scored_messages": _generate_topic_messages(
            rng, lambda: _generate_scored_payload(rng)
        ),
        "queue_deliveries": deliveries + rng.choices(deliveries, k=30),
        "offset_commits": [_generate_offset_commit(rng) for _ in range(120)],
        "labeled_posts": [_generate_labeled_post(rng, index) for index in range(150)],
        "sentiment_lexicon": LEXICON,
        "lexicon_lines": list(enumerate(lines, 1)),
        "events": [(rng.randrange(-5, 50),) for _ in range(80)],
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Split each table's rows round-robin across three files, so a stream reads them out of order.

    A table missing from ``rows_by_table`` is written as a single file with no rows.
    """
    for name, schema in TABLE_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3 if name in rows_by_table else 1):
            table = create_arrow_table(rows_by_table.get(name, [])[part::3], schema)
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")


def _generate_stored_posts(rng: random.Random) -> list[tuple]:
    posts, batch_time = [], DAY + 30
    for gap in [*rng.choices(_BATCH_GAPS, k=70), 7 * DAY, 15, 80 * DAY, 15, 15]:
        for _ in range(rng.randrange(1, 7)):
            id_and_user = f"p{rng.randrange(200)}", rng.choice(_USERS)
            times_and_score = (
                at(batch_time - rng.choice(_LAGS)),
                rng.choice(_SCORES),
                at(batch_time),
            )
            posts.append(
                (*id_and_user, text(rng), rng.choice(_PLATFORMS), *times_and_score)
            )
        batch_time -= gap
    return posts + rng.choices(posts, k=30)


def _generate_topic_messages(rng: random.Random, make_payload) -> list[tuple]:
    """Generate partitions with staggered start times and offsets that cross a block boundary."""
    messages = []
    for partition, start_time in enumerate([0, 0, DAY, 2 * DAY]):
        offset = 16_300
        for i in range(60):
            offset += rng.choice([1, 1, 1, 1, 2, 7]) + 50_000 * (i == 40)
            published_at = at(
                start_time + i * 300 + rng.choice([0, 0, 30, 600]) + 2 * DAY * (i > 50)
            )
            messages.append((partition, offset, published_at, make_payload()))
    return messages


def _generate_payload(rng: random.Random, posts: list[tuple]) -> bytes | None:
    if rng.random() < 0.15:
        return rng.choice(_MALFORMED_PAYLOADS)
    post_id, user, content, platform, event_time, _, _ = rng.choice(posts[:40])
    millis = int(event_time.timestamp() * 1000)
    fields = {"id": post_id, "user": user, "text": content, "platform": platform}
    fields |= rng.choice(
        [
            *(
                {"timestamp": millis},
                {"timestamp": str(millis)},
                {"timestamp": millis + 0.75},
            ),
            {
                "created_at": f"{event_time:%Y-%m-%d %H:%M:%S.%f}",
                "lang": rng.choice(["en", "EN", "pt "]),
            },
            {
                "created_at": "2025-06-12 02:30:00",
                "timestamp": rng.choice([-1, "n/a", True, 1e16]),
            },
        ]
    )
    overrides = [
        {"id": 7},
        {"id": ""},
        {"user": None},
        {"text": {"b": [1, "é"], "a": None}},
    ]
    overrides += [
        {"timestamp": None, "created_at": "2025-02-30 10:00:00"},
        {"timestamp": 1749600000},
    ]
    overrides += [{"likes": 3, "reply": False, "media": [], "client": {"id": 1}}]
    overrides += [{"timestamp": None, "created_at": "0001-01-01 00:00:00"}]
    overrides += [{"timestamp": 253402300799999}, *[{}] * 12]
    json_options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    return json.dumps(fields | rng.choice(overrides), **json_options).encode()


def _generate_scored_payload(rng: random.Random) -> bytes | None:
    if rng.random() < 0.15:
        return rng.choice(_MALFORMED_PAYLOADS)
    fields = {
        "id": rng.choice(["", f"p{rng.randrange(200)}", "7"]),
        "user": rng.choice([*_USERS, None]),
        "text": rng.choice([text(rng), "x" * 50, "😀" * 51, None]),
        "timestamp": rng.choice(
            [1749513605000, 1749513605000.9, "1749513605000", -1, 1e15]
        ),
        "sentiment_score": rng.choice([*_SCORES, 0.05000000074505806, 1, "0.4", None]),
        "processed_at": rng.choice(
            ["2025-06-10T00:00:15.021Z", "2025-13-10T00:00:15.021Z", 5]
        ),
    }
    return json.dumps(
        {key: value for key, value in fields.items() if rng.random() < 0.9}
    ).encode()


def _generate_offset_commit(rng: random.Random) -> tuple:
    group = rng.choice(["scoring", "Scoring", "audit"])
    partition = rng.choice([0, 1, 9] if group == "scoring" else [0, 1, 2, 3])
    offset = rng.choice([0, 16_300, 16_380, 30_000, 66_380, 10**10]) + rng.randrange(20)
    return (
        group,
        partition,
        offset,
        at(rng.randrange(30) * 600 + rng.choice([0, DAY, 2 * DAY])),
    )


def _generate_labeled_post(rng: random.Random, index: int) -> tuple:
    label = rng.choice(
        ["positive", "negative", "neutral"] * 3 + ["unsure", "Positive", None]
    )
    content = rng.choice([text(rng)] * 8 + ["good good", None])
    age_days = 30 if content == "good good" else rng.randrange(70)
    return index * 3, content, None, at(-age_days * DAY), label
