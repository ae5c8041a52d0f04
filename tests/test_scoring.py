"""Tests for sentiment scorers, the lexicon and labels."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from moodwire.functions.full_rules import tokenize_with_emoticons
from moodwire.functions.labels import format_feed_line, sentiment_label
from moodwire.functions.text import hashtags, text_preview, tokens
from moodwire.operators import joins, scoring
from moodwire.operators.lexicon import (
    REJECTED_LINE_SCHEMA,
    Lexicon,
    read_lexicon_file,
    update_lexicon,
)
from moodwire.operators.lexicon_reports import sentiment_drivers
from moodwire.plans.scoring import score_with_full_rules
from moodwire.schemas import LEXICON_TERM_SCHEMA
from moodwire.sources.datasets import Dataset
from moodwire.sources.english import load_english_terms
from moodwire.sources.tables import Table
from tests import awkward, plain
from tests.support import assert_same_rows, column, create_df, post, posts, rows

WEIGHTS = plain.group_weights_by_kind(awkward.LEXICON)

# Calculated by hand from the scoring rules and the test lexicon.
EXPECTED_SCORES = {
    "I love this stream! It is amazing and fast.": 0.8687,
    "The service is good": 0.4588,
    "The service is bad": -0.5423,
    "The service is very good": 0.5095,
    "The service is slightly bad": -0.4951,
    "The service is not good": -0.357,
    "The service isn't very good": -0.4013,
    "The service is GOOD": 0.5766,
    "THE SERVICE IS GOOD": 0.4588,
    "I hate this!!!!!": -0.7326,
    "The food is good but the service is slow and bad": -0.7391,
    "Is it bad??": -0.594,
    "The report for the second quarter arrives on Monday at noon": 0.0,
    "meh": 0.0258,
    "borderline": 0.05,
    "love hate!!!": 0.0,
    "café 😀": 0.0,
    "": 0.0,
    None: 0.0,
}


def texts(values):
    return create_df([(value,) for value in values], "text STRING")


def generate_random_texts(count):
    rng = random.Random(11)
    return [awkward.text(rng) for _ in range(count)]


def normalize_score(raw_score):
    return round(raw_score / math.sqrt(raw_score * raw_score + 15), 4)


def test_scores_match_hand_calculated_values(scorer):
    assert dict(rows(scorer(texts(EXPECTED_SCORES)))) == EXPECTED_SCORES


def test_scores_match_reference_implementation(scorer):
    cases = [*generate_random_texts(3000), "very GOOD not bad " * 10_000 + "but hate"]
    expected = [(text, plain.score(text, WEIGHTS)) for text in cases]
    assert_same_rows(rows(scorer(texts(cases))), expected)


def test_score_includes_last_word_of_long_text(scorer):
    assert column(scorer(texts(["word " * 200_000 + "good"])), "sentiment_score") == [
        0.4588
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aBé😀!?.'(_ \t\x0b\x1c\x85\xa0\u0301\u2003", max_size=12), min_size=40
    )
)
def test_tokens_match_reference_implementation(cases):
    cases = [*cases, "!!ab ab!! !ab! ab!!!! ?!?ab a! !a ab!? 😀😀. -ab ab-cd. !!"]
    actual = (
        texts(cases)
        .select(tokens("text"), tokenize_with_emoticons(F.col("text")))
        .collect()
    )
    assert actual == [
        (plain.tokens(text), plain.words_and_emoticons(text)) for text in cases
    ]


def test_full_rules_match_hand_calculated_values(lexicon):
    raw_scores = {
        "fine :)": 1.7,
        "it was the bomb": 3.0,
        "it was the kiss of death": -1.5 * 2,
        "it is kind of good": 2 - 0.293,
        "never so good": (2 + 0.293) * 1.5,
        "the least good": 2 * -0.74,
        "at least good": 2.0,
        "good...": 0.0,
        "good and it is not good": 2.0 + 2.0,
    }
    scored_df = scoring.full_rules_scorer(lexicon)(texts(raw_scores))
    assert dict(rows(scored_df)) == {
        text: normalize_score(score) for text, score in raw_scores.items()
    }


def test_full_rules_match_reference_implementation(lexicon):
    cases = [*generate_random_texts(4000), None]
    expected = [(text, plain.compute_full_score(text, WEIGHTS)) for text in cases]
    assert_same_rows(rows(scoring.full_rules_scorer(lexicon)(texts(cases))), expected)


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_full_rules_score_every_topic_message(spark, dataset, kind):
    data = Dataset(spark, dataset(kind))
    weights = plain.group_weights_by_kind(rows(data.table("sentiment_lexicon")))
    actual = rows(
        score_with_full_rules(spark, dataset(kind)), "text", "sentiment_score"
    )
    assert len(actual) == data.table("raw_messages").count()
    assert_same_rows(
        actual, [(text, plain.compute_full_score(text, weights)) for text, _ in actual]
    )


@pytest.mark.parametrize(
    "apply",
    [
        scoring.score_sentiment,
        scoring.score_by_sentence,
        sentiment_drivers,
        lambda df, lexicon: scoring.full_rules_scorer(lexicon)(df),
    ],
)
def test_joined_lexicon_matches_inline_lexicon(lexicon, apply):
    joined_lexicon = Lexicon(lexicon.terms, inline_limit=3)
    assert not joined_lexicon.is_inline
    duplicated_df = posts(*(post(text=text) for text in generate_random_texts(150) * 2))
    assert_same_rows(
        rows(apply(duplicated_df, joined_lexicon)), rows(apply(duplicated_df, lexicon))
    )


def test_custom_scorer_errors_are_isolated_per_row():
    def make_scorer():
        return {
            "fine": 0.25,
            "nothing": None,
            "undefined": math.nan,
            "wordy": "high",
        }.__getitem__

    cases = ["fine", "nothing", "undefined", "wordy", "raises", None]
    scores = dict(rows(scoring.score_with(texts(cases), make_scorer)))
    assert scores == dict.fromkeys(cases, 0.0) | {"fine": 0.25}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_custom_scorer_accepts_lexicon_of_any_size(monkeypatch, broadcast_bytes):
    def get_words_after_first(text):
        return text[text.index(" ") :].split()

    def make_scorer(valences):
        return lambda text: sum(valences[word] for word in get_words_after_first(text))

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    terms = [
        ("good", "valence", 2.0),
        ("bad", "valence", -0.5),
        ("very", "booster", 0.3),
    ]
    scorer = scoring.build_custom_lexicon_scorer(
        make_scorer, get_words_after_first, create_df(terms, LEXICON_TERM_SCHEMA)
    )
    cases = {
        "so good good": 4.0,
        "so good bad": 1.5,
        "so very good": 0.0,
        "good": 0.0,
        None: 0.0,
    }
    assert_same_rows(rows(scorer(texts([*cases] * 2))), [*cases.items()] * 2)


def test_custom_scorer_initialization_error_fails_job():
    def make_scorer():
        raise FileNotFoundError("no model")

    with pytest.raises(PythonException, match="no model"):
        scoring.score_with(texts(["fine"]), make_scorer).collect()


def test_english_lexicon_has_unique_terms_and_detects_polarity(spark):
    terms_df = load_english_terms(spark)
    assert terms_df.count() == terms_df.select("term").distinct().count()
    scored_df = scoring.score_sentiment(
        texts(["Really great", "Not great"]), Lexicon(terms_df)
    )
    labeled_df = scored_df.select("text", sentiment_label())
    assert dict(rows(labeled_df)) == {
        "Really great": "positive",
        "Not great": "negative",
    }


def test_update_lexicon_merges_file_and_reports_rejected_lines(
    spark, lexicon, tmp_path
):
    file = tmp_path / "edits.tsv"
    file.write_bytes(
        b"\xef\xbb\xbfZork\t1\r\n\nzork\t-2\nvery\t1\nmeh\tlow\ngood\t2.0\n"
    )
    lines_df = read_lexicon_file(spark, str(file))
    merged_df = update_lexicon(lexicon.terms, lines_df, str(tmp_path / "new"))
    assert rows(merged_df.filter("change <> 'kept'")) == [
        ("very", "valence", 1.0, "changed"),
        ("zork", "valence", -2.0, "added"),
    ]
    rejected_table = Table(
        spark, str(tmp_path / "new" / "rejected_lines"), REJECTED_LINE_SCHEMA
    )
    assert column(rejected_table.read(), "line_no") == [2, 5]
    assert set(
        column(update_lexicon(merged_df, lines_df, str(tmp_path / "new")), "change")
    ) == {"kept"}


def test_scores_at_thresholds_are_labeled_neutral():
    scores = [0.0501, 0.05, -0.05, -0.0501, math.nan, None]
    scores_df = create_df([(score,) for score in scores], "sentiment_score DOUBLE")
    labels = [row[0] for row in scores_df.select(sentiment_label()).collect()]
    assert labels == [
        "positive",
        "neutral",
        "neutral",
        "negative",
        "neutral",
        "neutral",
    ]


def test_previews_feed_lines_and_hashtags_use_code_points(spark):
    result_df = spark.range(1).select(
        text_preview(F.lit("😀" * 50)),
        text_preview(F.lit("😀" * 51)),
        text_preview(F.lit("hi"), always_ellipsis=True),
        format_feed_line(F.lit(0.0), F.lit("😀"), F.lit("hi")),
        format_feed_line(F.lit(-0.5), F.lit("a" * 16), F.lit(""), {"negative": "-"}),
        hashtags(F.lit("#One #one\t#é_2! a#b http://x/#y ##z\xa0#w")),
    )
    assert list(result_df.head()) == [
        "😀" * 50,
        "😀" * 50 + "...",
        "hi...",
        f"⚪ NEUTRO   | Score:  0.0000 | User: {'😀':<15} | hi",
        f"- | Score: -0.5000 | User: {'a' * 16} | ",
        ["one", "é_2"],
    ]
