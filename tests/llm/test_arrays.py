"""Test the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.arrays import HashTable, hash_spans
from moodwire.llm.frames import tree_aggregate
from moodwire.llm.texts import ALPHANUMERIC, Texts, slice_by_size
from tests.llm.corpus import tokenize_alphanumeric


@settings(deadline=None)
@given(st.lists(st.none() | st.text()))
def test_words_do_not_cross_text_boundaries(values):
    texts = Texts.of(values).lowered()
    words = texts.words(ALPHANUMERIC)
    actual = [
        texts.data[start:end].decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == [word for value in values for word in tokenize_alphanumeric(value)]
    assert words.counts.tolist() == [
        len(tokenize_alphanumeric(value)) for value in values
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=26)))
def test_span_hashes_match_iff_spans_are_equal(values):
    texts = Texts.of(values)
    hashes = hash_spans(texts.data, texts.offsets[:-1], texts.offsets[1:]).tolist()
    assert (
        len(set(zip(values, hashes, strict=True)))
        == len(set(values))
        == len(set(hashes))
    )


def test_hash_table_handles_collisions_in_last_slot():
    keys = np.arange(1, 41, dtype=np.uint64) << 32 | 0xFFFF
    table = HashTable.of(keys[:30])
    assert table.get(keys).tolist() == [*range(30), *[-1] * 10]


def test_slice_by_size_covers_all_items_and_splits_after_oversized_item():
    assert list(slice_by_size(np.array([4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_tree_aggregate_merges_many_partitions_in_multiple_levels(spark):
    def merge(tables):
        counts = [table["rows"][0].as_py() for table in tables]
        return pa.table({"rows": [sum(counts)], "merged": [len(counts)]})

    summary = tree_aggregate(
        spark.range(1000, numPartitions=34),
        lambda batches: pa.table({"rows": [sum(map(len, batches))]}),
        merge,
    )
    assert summary.to_pylist() == [{"rows": 1000, "merged": 2}]
