"""Tests for suffix sorting against sorted(), and substring deduplication against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import queries
from moodwire.llm.frames import read_corpus_table
from moodwire.llm.substring_dedup import remove_repeated_substrings
from moodwire.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    rank,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

PARTS = [b"a", b"b", b"\x00", b"\xff", b"a" * 30, b"ab" * 25, bytes(24)]


def reference_substring_dedup(docs, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen_rank = {}
    for doc_id, data in sorted(encoded, key=lambda row: rank(row[0])):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank.setdefault(
                data[start : start + length], rank(doc_id)
            ) < rank(doc_id):
                removal_mask[start : start + length] = b"\x01" * length
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), len(
            re.findall(b"\x01+", removal_mask)
        ), kept_bytes


def test_difference_cover_yields_each_nonzero_difference_once():
    differences = [
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER if a != b
    ]
    assert sorted(differences) == list(range(1, PERIOD))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(PARTS), max_size=20).map(b"".join), st.integers(20, 300)
)
def test_concatenated_buckets_equal_suffix_array(data, bucket_size):
    buckets = SuffixSorter(data).sorted_buckets(np.arange(len(data)), bucket_size)
    actual = [start for starts in buckets for start in starts.tolist()]
    assert actual == sorted(range(len(data)), key=lambda start: data[start:])


@pytest.mark.parametrize(
    "length, options",
    [
        (50, {}),
        (50, {"block_bytes": 3000, "hot_anchor": 6}),
        (11, {"block_bytes": 9000}),
    ],
)
def test_dedup_of_overlapping_passages_matches_reference(length, options):
    rng = random.Random(length)
    source = generate_text(1, 150).replace("w1", "é")

    def sample_passage() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(30, 90)] + rng.choice("#+-")

    docs = [
        (n // 2, sample_passage() + sample_passage() + generate_text(n, 20))
        for n in range(2, 200)
    ]
    docs += [
        (300, "ab" * 900),
        (301, "x" + "ba" * 500),
        (302, generate_text(999, 20) * 3),
        docs[5],
    ]
    docs += [(None, source), *EDGE_CASE_ROWS]
    rng.shuffle(docs)
    docs_df = with_conflicting_columns(documents(docs), "block", "n_bytes", "docs")
    deduped_df = remove_repeated_substrings(docs_df, length, **options)
    deduped_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    )
    assert_same_rows(rows(deduped_df), list(reference_substring_dedup(docs, length)))


def test_removes_50_byte_match_and_keeps_49_byte_match_from_long_text():
    long_text = generate_text(1, 300_000)
    docs = [
        (1, long_text),
        (2, f"<{long_text[-50:]}>"),
        (3, f"<{long_text[:49]}>"),
        (4, f"é{long_text}"),
        (5, None),
    ]
    deduped_df = remove_repeated_substrings(with_conflicting_columns(documents(docs)))
    assert rows(deduped_df, "doc_id", "kept_text", "odd.name") == [
        (*row, "mine") for row in [docs[0], (2, "<>"), docs[2], (4, "é"), docs[4]]
    ]


def test_matches_do_not_cross_document_boundaries():
    text = generate_text(1, 20)[:80]
    docs_df = documents([(1, text[:40]), (2, text[40:]), (3, text)]).coalesce(1)
    assert rows(remove_repeated_substrings(docs_df), "n_removed") == [(0,)] * 3


def test_empty_input_returns_no_rows():
    assert rows(remove_repeated_substrings(documents([]))) == []


def test_repeated_substrings_query_matches_reference(spark, dataset):
    docs = rows(read_corpus_table(spark, dataset("sample")), "doc_id", "text")
    expected = [
        (*row, hashlib.sha256(kept_bytes).hexdigest())
        for *row, kept_bytes in reference_substring_dedup(docs, 50)
    ]
    assert rows(queries.repeated_substrings(spark, dataset("sample"))) == expected
