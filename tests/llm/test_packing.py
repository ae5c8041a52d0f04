"""Tests for sequence packing: round trips, source mixtures and parity with a sequential scheduler."""

from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.packing import assemble_sequences, pack_documents
from moodwire.llm.round_robin import SHARE_BITS, RoundRobinSchedule
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import create_df, rows

DOCS = [
    (n, generate_text(n, 30 + n), ("web", "web", "code", "books")[n % 4])
    for n in range(40)
]


def make_docs_with_source(docs):
    return create_df(docs, "doc_id BIGINT, text STRING, source STRING")


def reference_schedule(schedule: RoundRobinSchedule) -> list[int]:
    """Return the queue index of each output token using sequential deficit round robin."""
    remaining = list(schedule.totals)
    deficit = defaultdict(Fraction)
    output = []
    while capacity := min(schedule.room, sum(remaining)):
        for i, queue in enumerate(schedule.order):
            deficit[queue] += capacity * Fraction(
                schedule.shares[queue], 1 << SHARE_BITS
            )
            later_tokens = sum(
                remaining[later_queue] for later_queue in schedule.order[i + 1 :]
            )
            allocated = min(
                max(floor(deficit[queue]), capacity - later_tokens), remaining[queue]
            )
            deficit[queue] -= allocated
            remaining[queue] -= allocated
            capacity -= allocated
            output += [queue] * allocated
    return output


def compute_window_mixtures(segments) -> list[Counter]:
    windows = defaultdict(Counter)
    for sequence_id, source, length in rows(
        segments, "sequence_id", "source", "length"
    ):
        windows[sequence_id][source] += length
    return [windows[i] for i in range(len(windows))]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(0, 9)), min_size=1, max_size=5),
    st.integers(1, 12),
)
def test_token_range_positions_match_sequential_reference(queues, capacity):
    schedule = RoundRobinSchedule(*zip(*queues, strict=True), capacity)
    expected_queues = np.array(reference_schedule(schedule))
    for queue, total in enumerate(schedule.totals):
        for start in range(0, total, 17):
            offsets, targets = schedule.turns(queue, start, total)
            positions = np.arange(start, total) + np.repeat(
                targets - offsets, np.diff([*offsets, total])
            )
            assert (
                positions.tolist()
                == np.flatnonzero(expected_queues == queue)[start:].tolist()
            )


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=9), st.integers(1, 40))
def test_spans_fill_queue_slots_in_order_and_in_proportion_to_size(
    span_sizes, capacity
):
    bounds = np.cumsum([0, *span_sizes])
    total = sum(span_sizes)
    schedule = RoundRobinSchedule([total, 70], [1, 2], capacity)
    slots = np.flatnonzero(np.array(reference_schedule(schedule)) == 0)
    offsets, targets = schedule.turns(
        0, bounds[:-1], bounds[1:], (bounds[:-1], bounds[1:])
    )
    positions = np.arange(total) + np.repeat(
        targets - offsets, np.diff([*offsets, total])
    )
    assert sorted(positions) == slots.tolist()
    round_ends = np.arange(0, total + 70, capacity)
    for span_slots in np.split(positions, bounds[1:-1]):
        deficits = np.searchsorted(slots, round_ends) * len(
            span_slots
        ) / total - np.searchsorted(span_slots, round_ends)
        assert (np.diff(span_slots) > 0).all() and abs(
            deficits
        ).max() < total.bit_length()


def test_tiny_source_is_evenly_spaced_at_trillion_token_scale():
    totals = [3, 30 * 10**12]
    offsets, targets = RoundRobinSchedule(totals, [1, 10**6], 1024).turns(0, 0, 3)
    assert offsets.tolist() == [0, 1, 2]
    assert np.allclose(targets, [1e6, 2e6, 3e6], rtol=0.01)


@pytest.mark.parametrize("options", [{}, {"windows_per_round": 3, "max_queues": 2}])
def test_packs_every_token_exactly_once_without_gaps(tokenizer, library_ids, options):
    docs = [
        *DOCS,
        *[(*row, None) for row in EDGE_CASE_ROWS],
        (77, generate_text(7, 100_000, 900), "long"),
    ]
    docs_df = with_conflicting_columns(
        make_docs_with_source(docs), "queue", "range", "offset"
    )
    segments = (
        pack_documents(docs_df, tokenizer, window=256, **options).toArrow().to_pylist()
    )

    expected = Counter()
    actual = Counter()
    window_lengths = Counter()
    for doc_id, text, _ in docs:
        ids = [*library_ids(text), 0]
        expected.update((doc_id, len(ids), i, token) for i, token in enumerate(ids))
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        ids = enumerate(np.frombuffer(segment["ids"], "<u4").tolist(), segment["start"])
        actual.update(
            (segment["doc_id"], segment["doc_tokens"], i, token) for i, token in ids
        )
        assert (
            segment["offset"] == window_lengths[segment["sequence_id"]]
            and segment["length"] > 0
        )
        window_lengths[segment["sequence_id"]] += segment["length"]
    assert actual == expected
    assert window_lengths.total() == expected.total()
    assert {window_lengths[i] for i in range(len(window_lengths) - 1)} == {256}


def test_windows_match_corpus_mixture_by_default(tokenizer):
    *windows, last_window = compute_window_mixtures(
        pack_documents(make_docs_with_source(DOCS), tokenizer, window=100)
    )
    corpus_counts = sum(windows, last_window)
    for window in windows:
        assert all(
            abs(window[s] - 100 * n / corpus_counts.total()) < 2
            for s, n in corpus_counts.items()
        )


def test_sources_sharing_a_queue_keep_their_proportions(spark, tokenizer, library_ids):
    sources = [*(f"site {n}" for n in range(99)), None]
    docs = [(n, generate_text(n, 60 + n % 7), sources[n % 100]) for n in range(300)]
    segments = pack_documents(make_docs_with_source(docs), tokenizer).toArrow()
    windows, running_counts = compute_window_mixtures(segments), Counter()
    corpus_counts = sum(windows, Counter())
    for window in windows:
        running_counts += window
        progress = running_counts.total() / corpus_counts.total()
        assert (
            max(
                abs(running_counts[source] - progress * n)
                for source, n in corpus_counts.items()
            )
            < 8
        )

    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in rows(segments, "doc_id", "start", "ids"):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text, _ in docs
    }

    conf_keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.execution.arrow.maxRecordsPerBatch",
    ]
    original_conf = {key: spark.conf.get(key) for key in conf_keys}
    try:
        for key in original_conf:
            spark.conf.set(key, "3")
        assert rows(
            pack_documents(make_docs_with_source(docs[::-1]), tokenizer).toArrow()
        ) == rows(segments)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def test_weights_apply_until_source_is_exhausted_and_unweighted_sources_come_last(
    tokenizer,
):
    segments_df = pack_documents(
        make_docs_with_source(DOCS), tokenizer, {"web": 1, "code": 3}, window=100
    )
    windows = compute_window_mixtures(segments_df)
    mixed_windows = [window for window in windows if window["code"]][:-1]
    assert len(mixed_windows) > 10 and all(
        window == {"web": 25, "code": 75} for window in mixed_windows
    )
    assert sum(1 for window in windows if window["web"] and window["books"]) <= 1


def test_output_is_independent_of_partitioning(spark, tokenizer):
    expected = rows(pack_documents(make_docs_with_source(DOCS), tokenizer))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    try:
        assert (
            rows(
                pack_documents(
                    make_docs_with_source(DOCS[::-1]).repartition(3), tokenizer
                )
            )
            == expected
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_assembles_segments_into_padded_windows(tokenizer, library_ids):
    segments_df = pack_documents(
        make_docs_with_source([(1, "one two three four five", "web")]),
        tokenizer,
        window=4,
    )
    windows = rows(
        assemble_sequences(segments_df, 4, pad_id=7), "sequence_id", "n_tokens", "ids"
    )
    assert [n_tokens for _, n_tokens, _ in windows] == [4, 2]
    ids = np.frombuffer(b"".join(ids for *_, ids in windows), "<u4").tolist()
    assert ids == [*library_ids("one two three four five"), 0, 7, 7]


def test_handles_empty_input(tokenizer):
    assert rows(pack_documents(make_docs_with_source([]), tokenizer)) == []
