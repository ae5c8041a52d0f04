"""Tests for benchmark decontamination against a brute-force n-gram search."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import queries
from moodwire.llm.automaton import SuffixAutomaton
from moodwire.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from moodwire.llm.texts import ALPHANUMERIC, Texts
from moodwire.llm.window_screen import WindowBloomFilter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    tokenize_alphanumeric,
    run_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, rows

SEQUENCES = st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=5)
QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[10:]) + " and more"),
    (2, "Short item!"),
    (2, "Short item!"),
    (3, None),
    (4, "?!"),
    (None, "no id"),
]


def benchmark(items=BENCHMARK_ITEMS):
    return create_df(items, "item_id BIGINT, text STRING")


def reference_hits(text, items, window):
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_alphanumeric(item_text)
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions |= set(range(i, i + size))
                matched_ids.add(item_id)
    return hit_positions, sorted(str(item_id) for item_id in matched_ids - {None})


@settings(deadline=None)
@given(SEQUENCES, st.lists(st.integers(0, 3), max_size=30))
def test_suffix_automaton_tracks_longest_match(sequences, tokens):
    substrings = {
        tuple(s[a:b])
        for s in sequences
        for a in range(len(s))
        for b in range(len(s) + 1)
    }
    expected = [
        max(
            size
            for size in range(end + 1)
            if tuple(tokens[end - size : end]) in substrings | {()}
        )
        for end in range(1, len(tokens) + 1)
    ]
    assert SuffixAutomaton(sequences).stream(tokens)[1].tolist() == expected


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
def test_hit_positions_and_item_ids_match_reference(items, texts, window):
    items = [(str(i), " ".join(map(str, item))) for i, item in enumerate(items)]
    texts = [" ".join(map(str, text)) for text in texts]
    table = pa.table(
        [[i for i, _ in items], [t for _, t in items]], ["item_id", "text"]
    )
    result = BenchmarkIndex(table, window).match(Texts.of(texts))
    for text, spans, ids in zip(
        texts, result["spans"].to_pylist(), result["item_ids"], strict=True
    ):
        hit_positions = {
            i for span in spans for i in range(span["first_word"], span["end_word"])
        }
        assert (hit_positions, ids) == reference_hits(text, items, window)


def run_contamination_screen(texts, items, window, size):
    bloom_filter = WindowBloomFilter(window, size)
    bloom_filter.add(Texts.of(items).words(ALPHANUMERIC))
    return bloom_filter.passes(Texts.of(texts).words(ALPHANUMERIC)).tolist()


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 5), st.sampled_from([1, 64, 4096]))
def test_bloom_filter_has_no_false_negatives_at_any_size(items, texts, window, size):
    items, texts = (
        [" ".join(map(str, words)) for words in sequences]
        for sequences in (items, texts)
    )
    for text, is_candidate in zip(
        texts, run_contamination_screen(texts, items, window, size), strict=True
    ):
        assert (
            is_candidate or not reference_hits(text, list(enumerate(items)), window)[0]
        )


def test_bloom_filter_excludes_clean_texts():
    items = [generate_text(seed, 5 + seed % 40, 50) for seed in range(2000)]
    texts = [
        *(generate_text(seed, 1000, 5000) for seed in range(5000, 5300)),
        f"a {items[20]} b",
    ]
    assert run_contamination_screen(texts, items, 13, len("".join(items))) == [
        False
    ] * 300 + [True]


def test_memory_is_bounded_when_all_items_share_a_prefix():
    instructions = generate_text(4, 60)
    ids = [str(i) for i in range(1000)]
    items = pa.table(
        {"item_id": ids, "text": [f"{instructions} q{item_id}" for item_id in ids]}
    )
    index = BenchmarkIndex(items, 13)
    texts = Texts.of([f"{instructions} and again " * 3] * 50)
    tracemalloc.start()
    try:
        result = index.match(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result["item_ids"] == [sorted(ids)] * 50
    assert peak_bytes < 16 << 20


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_edge_cases_match_reference_with_single_or_multiple_automata(part_bytes):
    twelve_words = " ".join(QUESTION.split()[:12])
    docs = [
        *EDGE_CASE_ROWS,
        (1, QUESTION.upper().replace(" ", ",\n") + " and more, SHORT item"),
        (2, f"{twelve_words} break {twelve_words}"),
        (3, f"{generate_text(2, 200_000)} {QUESTION}"),
    ]
    expected = []
    for doc_id, text in docs:
        (hits, ids), n_words = reference_hits(text, BENCHMARK_ITEMS, 13), len(
            tokenize_alphanumeric(text)
        )
        expected.append(
            (doc_id, n_words, len(hits), ids, bool(hits) and 20 * len(hits) >= n_words)
        )
    result_df = find_contamination(documents(docs), benchmark(), part_bytes=part_bytes)
    assert_same_rows(
        rows(result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it():
    docs_df = documents(
        [
            (1, f"short item {generate_text(3, 38)}"),
            (2, f"né short item. {generate_text(3, 38)}"),
            (3, None),
        ]
    )
    docs_df = with_conflicting_columns(docs_df, "n_hit", "contaminated", "clean_text")
    clean_df = decontaminate(docs_df, benchmark())
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text", "n_hit") == [
        (2, f"né . {generate_text(3, 38)}", "mine"),
        (3, None, "mine"),
    ]


def test_avoids_shuffle_and_replaces_conflicting_columns():
    result_df = find_contamination(
        with_conflicting_columns(documents([(1, QUESTION)]), "N_HIT"), benchmark()
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert rows(result_df, "n_hit", "longest_match", "odd.name") == [(30, 30, "mine")]


def test_handles_empty_corpus_or_benchmark():
    assert rows(find_contamination(documents([]), benchmark())) == []
    assert rows(
        find_contamination(documents([(1, "a b")]), benchmark([])), "n_hit"
    ) == [(0,)]


def test_report_matches_reference_sql(spark, dataset):
    expected = run_corpus_sql(queries.CONTAMINATION_SQL, dataset("sample"))
    assert any(expected["contaminated"].to_pylist())
    assert rows(queries.contamination(spark, dataset("sample"))) == rows(expected)
