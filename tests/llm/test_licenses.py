"""Tests for license scanning against a brute-force name search and on reworded notices."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import queries
from moodwire.llm.frames import read_corpus_table
from moodwire.llm.license_templates import TEMPLATES, LicenseTemplate
from moodwire.llm.licenses import MIN_SCORE, SLACK_WORDS, LicenseIndex, scan_licenses
from moodwire.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    tokenize_alphanumeric,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows

INDEX = LicenseIndex(TEMPLATES, MIN_SCORE, SLACK_WORDS)
NAMES = [template.name for template in TEMPLATES if not template.key_phrases]
NOTICES = {
    template.name: template.text for template in TEMPLATES if template.key_phrases
}
WORDS = [
    "MIT",
    "license",
    "License,",
    "general public",
    "lesser",
    "apache",
    "x",
    "mité",
]


def matches(*texts):
    return INDEX.scan(Texts.of(texts))["license_matches"].to_pylist()


def reference_name_positions(text, names):
    words = tokenize_alphanumeric(text)
    candidates = ((i, name) for name in names for i in range(len(words)))
    return sorted(
        (i, n) for i, n in candidates if words[i : i + n.count(" ") + 1] == n.split()
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), max_size=4)
)
def test_finds_all_name_occurrences_without_crossing_text_boundaries(texts):
    for text, text_matches in zip(texts, matches(*texts), strict=True):
        assert sorted(
            (m["first_word"], m["template"]) for m in text_matches
        ) == reference_name_positions(text, NAMES)


@pytest.mark.parametrize("name", NOTICES)
def test_notice_in_code_comment_matches_once(name):
    comment = (
        "one two\n" + NOTICES[name].replace("\n", "\n * ").upper() + " */ int main"
    )
    notice_matches = [
        match for match in matches(comment)[0] if match["template"] in NOTICES
    ]
    assert [(m["template"], m["first_word"], m["score"]) for m in notice_matches] == [
        (name, 2, 1.0)
    ]


def test_reworded_notice_matches_only_if_key_phrases_are_intact():
    grant = " ".join(NOTICES["mit grant"].split())
    reworded = grant.replace(
        "associated documentation", "all of the related manual and help"
    )
    [match], [] = matches(reworded, grant.replace("free of charge", "for a fee"))
    assert match["label"] == "mit" and MIN_SCORE <= match["score"] < 1


def test_notice_with_reordered_words_does_not_match():
    phrases = "permission is hereby granted free of charge without restriction "
    assert matches(phrases + " ".join(sorted(NOTICES["mit grant"].split()))) == [[]]


def test_rejects_key_phrase_missing_from_template():
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex(
            [LicenseTemplate("x", "x", "some terms", ("other terms",))],
            MIN_SCORE,
            SLACK_WORDS,
        )


def test_scans_edge_case_rows_without_shuffle():
    docs = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 200_000) + " GNU Lesser General Public License, CC BY-NC"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(docs), "licenses", "n_words")
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert_same_rows(
        rows(scanned_df, "doc_id", "licenses", "license_score"),
        [
            *((doc_id, [], 0.0) for doc_id, _ in EDGE_CASE_ROWS),
            (1, ["cc-by-nc", "gpl", "lgpl"], 1.0),
        ],
    )


def test_handles_empty_input():
    assert rows(scan_licenses(documents([]))) == []


def test_report_matches_reference(spark, dataset):
    expected = []
    for doc_id, text in rows(
        read_corpus_table(spark, dataset("sample")), "doc_id", "text"
    ):
        starts = [
            start for start, _ in reference_name_positions(text, queries.COUNTED_NAMES)
        ]
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, len(tokenize_alphanumeric(text)), len(starts), *start_bounds)
        )
    report_df = queries.license_mentions(spark, dataset("sample"))
    assert (
        rows(report_df, "doc_id", "n_words", "n_base", "first_word", "last_word")
        == expected
    )
