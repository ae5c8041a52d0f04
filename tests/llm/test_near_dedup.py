"""Tests for near-duplicate detection against an all-pairs Jaccard comparison."""

import random
from unittest.mock import Mock

import numpy as np
import pytest

from moodwire.llm import linking, queries
from moodwire.llm.components import connected_components
from moodwire.llm.minhash import SimilarityConfig
from moodwire.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from moodwire.llm.texts import Texts
from moodwire.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    lowered,
    generate_text,
    rank,
    tokenize_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, rows


def reference_components(docs, shingle_words):
    shingle_sets = []
    for _, text in docs:
        words = tokenize_whitespace(lowered(text))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    components = [{idx} for idx in range(len(docs))]
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                merged = components[i] | components[j]
                components = [
                    merged if idx in merged else current
                    for idx, current in enumerate(components)
                ]
    for (doc_id, _), shingles, component in zip(
        docs, shingle_sets, components, strict=True
    ):
        component_id = min((docs[idx][0] for idx in component), key=rank)
        yield doc_id, len(shingles), component_id, component_id == doc_id


def edited(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


def test_minhash_estimates_high_similarity_accurately_without_false_negatives():
    config = SimilarityConfig(shingle_words=1)
    for n_shared, jaccard, max_std in [(80, 0.8, 0.035), (96, 0.96, 0.015)]:
        n_unique = (100 - n_shared) // 2
        texts = [
            f"{generate_text(n // 2, n_shared)} {generate_text(10_000 + n, n_unique)}"
            for n in range(2000)
        ]
        signatures = config.sign(Texts.of(texts))
        sketches = np.frombuffer(b"".join(signatures["sketch"]), np.uint64).reshape(
            2000, -1
        )
        estimates = config.estimate(sketches[::2], sketches[1::2])
        assert abs(estimates.mean() - jaccard) < 0.005 and estimates.std() < max_std
        assert estimates.min() > config.least_estimate > 0.6
        bands = np.array(signatures["bands"])
        assert (bands[::2] == bands[1::2]).any(axis=1).all()


@pytest.mark.parametrize("chunk_docs", [512, 4])
def test_large_clusters_chains_and_borderline_pairs_match_reference(
    monkeypatch, chunk_docs
):
    spanning_links_spy = Mock(wraps=linking.spanning_links)
    monkeypatch.setattr(linking, "spanning_links", spanning_links_spy)
    rng = random.Random(1)
    base_text = generate_text(1, 100)
    texts = [edited(base_text, rng.randrange(9), rng) for _ in range(90)] + [
        generate_text(2, 100)
    ]
    for _ in range(45):
        texts.append(edited(texts[-1], 4, rng))
    # Add pairs exactly at and just below the 80% Jaccard similarity threshold.
    texts += [
        generate_text(3, 101),
        generate_text(3, 81),
        generate_text(4, 101),
        generate_text(4, 80),
        "One",
        "one\n",
        "two",
    ]
    rng.shuffle(texts)
    docs = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, base_text),
        (3, generate_text(3, 101).upper()),
    ]
    docs_df = with_conflicting_columns(documents(docs), "kept", "node", "signature")
    result_df = find_near_duplicates(
        docs_df, SimilarityConfig(shingle_words=2), chunk_docs
    )
    assert_same_rows(rows(result_df), list(reference_components(docs, 2)))
    assert spanning_links_spy.called == (chunk_docs == 4)


def test_finds_large_clusters_when_tables_exceed_broadcast_threshold(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    rng = random.Random(2)
    texts = (
        [generate_text(1, 60)] * 30
        + [None] * 30
        + [generate_text(n // 2, 60) for n in range(20, 30)]
    )
    texts += [edited(generate_text(n % 3 + 2, 100), 1, rng) for n in range(45)]
    docs = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_near_duplicates(
        documents(docs), SimilarityConfig(shingle_words=2), chunk_docs=8
    )
    assert_same_rows(rows(result_df), list(reference_components(docs, 2)))


def test_keeps_one_row_per_cluster_and_compares_full_texts():
    long_text = generate_text(1, 150_000)
    short_text = generate_text(2, 60)
    docs = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, f"{long_text} {generate_text(3, 60_000)}"),
    ]
    docs += [(4, short_text), (4, short_text), (5, short_text), (6, None), (7, None)]
    docs_df = with_conflicting_columns(documents(docs), "doc_rank", "leader")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id") == [(1,), (3,), (4,), (6,), (7,)]


def test_connected_components_handles_chains_and_stars_across_partitions():
    chain_edges = [(n, n + 1) for n in range(150)]
    star_edges = [(n, 1000) for n in range(1001, 1100)]
    components = connected_components(
        create_df(chain_edges + star_edges, "node BIGINT, root BIGINT"), 50
    )
    components = dict(rows(components, "node", "component"))
    assert components == {n: components[0] for n in range(151)} | {
        n: components[1000] for n in range(1000, 1100)
    }
    assert components[0] != components[1000]


def test_handles_empty_input():
    assert rows(find_near_duplicates(documents([]))) == []


def test_report_matches_reference_sql(spark, dataset):
    expected = run_corpus_sql(queries.NEAR_DUPLICATES_SQL, dataset("sample"))
    assert not all(expected["kept"].to_pylist())
    assert rows(queries.near_duplicates(spark, dataset("sample"))) == rows(expected)
