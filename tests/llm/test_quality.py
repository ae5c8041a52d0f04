"""Tests for quality metrics against reference counts, and for model accuracy on held-out labels."""

import random
import re
from collections import Counter

import numpy as np

from moodwire.llm.frames import read_corpus_table
from moodwire.llm.likelihood_ratios import QualityModel
from moodwire.llm.quality import assess_quality, filter_quality, fit_quality_model
from moodwire.llm.queries import load_quality_labels
from moodwire.llm.texts import Texts
from moodwire.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    tokenize_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, rows

ZERO_WEIGHT_MODEL = QualityModel(np.zeros(16))


def labels(pairs):
    return create_df(pairs, "doc_id BIGINT, trusted BOOLEAN")


def reference_quality_metrics(text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_without_shuffle():
    rng = random.Random(1)
    fragments = [
        "a",
        "B",
        "b",
        "é#",
        "<🙂>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(2, 50)}"
    )
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated.rpartition(" ")[0],
        generate_text(3, 200_000, 90),
    ]
    docs = [*enumerate(texts), *EDGE_CASE_ROWS]
    assessed_df = assess_quality(
        with_conflicting_columns(documents(docs), "n_words", "kept"), ZERO_WEIGHT_MODEL
    )
    assert "Exchange" not in get_physical_plan(assessed_df)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_same_rows(
        rows(assessed_df, "doc_id", *metric_cols),
        [(i, *reference_quality_metrics(t)) for i, t in docs],
    )


def test_model_predicts_held_out_labels(spark, dataset):
    docs_df = read_corpus_table(spark, dataset("sample"))
    labels_df = load_quality_labels(spark, dataset("sample"))
    model = fit_quality_model(docs_df, labels_df.filter("doc_id % 3 != 0"))
    holdout_df = assess_quality(docs_df, model).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    outcomes = Counter(rows(holdout_df.filter("NOT base_failed"), "trusted", "kept"))
    assert (
        outcomes[True, True]
        >= 0.95 * (outcomes[True, True] + outcomes[True, False])
        > 0
    )
    assert (
        outcomes[False, False]
        >= 0.8 * (outcomes[False, False] + outcomes[False, True])
        > 0
    )
    # Documents with a null `trusted` label are well written but toxic.
    assert outcomes[None, False] > outcomes[None, True]


def test_drops_unlabeled_low_quality_docs_of_any_length_and_keeps_good_duplicates():
    good_docs = [(n, generate_text(n, 80, 300)) for n in range(60)]
    good_docs += [(n, generate_text(100, 80, 300)) for n in range(100, 2000)]
    low_quality_docs = [
        (n, generate_text(n, 80, 300).replace(" ", " $$ ")) for n in range(60, 80)
    ]
    low_quality_docs.append((80, generate_text(80, 3000, 300).replace(" ", "$$ ")))
    label_rows = [*((n, True) for n in range(40)), *((n, False) for n in range(60, 70))]
    label_rows += [(0, True), (60, True), (75, None), (None, True), (12345, False)]
    docs_df = with_conflicting_columns(
        documents([*good_docs, *low_quality_docs, *EDGE_CASE_ROWS]), "kept", "trusted"
    )
    filtered_df = filter_quality(
        docs_df, fit_quality_model(docs_df, labels(label_rows), bucket_bits=14)
    )
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == good_docs


def test_drops_well_written_toxic_docs_and_keeps_frequent_unlabeled_phrase():
    # The toxic words are synthetic placeholders.
    toxic_docs = [
        (n, f"grubwit {generate_text(n, 160, 300)} snarf") for n in range(100, 160)
    ]
    good_docs = [(n, generate_text(n, 160, 300)) for n in range(100)]
    good_docs += [
        (n, f"{generate_text(n, 160, 300)} best wishes") for n in range(200, 300)
    ]
    label_rows = [
        *((n, True, None) for n in range(80)),
        *((n, True, True) for n in range(100, 130)),
    ]
    label_rows += [
        (100, True, False),
        (130, None, True),
        (None, None, True),
        (90, None, None),
    ]
    docs_df = with_conflicting_columns(
        documents([*good_docs, *toxic_docs, *EDGE_CASE_ROWS]), "toxic", "shunned_score"
    )
    model = fit_quality_model(
        docs_df, create_df(label_rows, "doc_id BIGINT, trusted BOOLEAN, toxic BOOLEAN")
    )
    assert rows(filter_quality(docs_df, model), "doc_id", "text") == good_docs


def test_model_is_identical_with_broadcast_and_shuffle_joins(monkeypatch):
    docs_df = documents(
        [*((n, generate_text(n % 20, 80, 300)) for n in range(70)), *EDGE_CASE_ROWS]
    )
    labels_df = labels([(n, n < 10) for n in range(14)])
    broadcast_model = fit_quality_model(docs_df, labels_df)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    shuffle_model = fit_quality_model(docs_df.repartition(3), labels_df)
    assert np.array_equal(shuffle_model.log_ratios, broadcast_model.log_ratios)
    assert shuffle_model.threshold == broadcast_model.threshold


def test_scores_are_averaged_over_ngrams_and_words():
    model = QualityModel(np.full(16, 0.5), shunned_log_ratios=np.full(4, -2.0))
    scores = model.score(Texts.of(["a", generate_text(1, 999), None]))
    assert scores["quality_score"].tolist() == [0.5, 0.5, 0.0]
    assert scores["shunned_score"].tolist() == [-2.0, -2.0, 0.0]


def test_applies_only_base_rules_without_labels():
    docs_df = documents([(1, generate_text(1, 60)), (2, "too short")])
    assert rows(
        filter_quality(docs_df, fit_quality_model(docs_df, labels([]))), "doc_id"
    ) == [(1,)]


def test_handles_empty_input():
    model = fit_quality_model(documents([]), labels([(1, True)]))
    assert rows(assess_quality(documents([]), model)) == []
