"""Tests for trained models against held-out labels, exact solutions and synthetic patterns."""

import math
import random
from collections import defaultdict
from datetime import date
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from moodwire.models import term_weights
from moodwire.models.propagation import propagate_term_polarity
from moodwire.models.segments import segment_users
from moodwire.operators import joins
from moodwire.operators.lexicon import read_lexicon_file, write_lexicon_file
from moodwire.schemas import LABELED_POST_SCHEMA
from moodwire.sources.datasets import Dataset, stored_posts
from tests import awkward, plain
from tests.awkward import DAY
from tests.support import assert_same_rows, at, column, create_df, post, posts, rows


def create_labeled_df(*examples):
    """Create a DataFrame of labeled posts from (text, label, days_ago) tuples."""
    records = [
        (i, text, None, at(-days_ago * DAY), label)
        for i, (text, label, days_ago) in enumerate(examples)
    ]
    return create_df(records, LABELED_POST_SCHEMA)


def test_term_weights_match_reference_when_vocabulary_is_too_large_to_broadcast(
    monkeypatch,
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    monkeypatch.setattr(term_weights, "JOINT_TERMS", 2)
    examples = [
        ("aa bb", "positive"),
        ("bb cc", "negative"),
        ("aa bb dd", "neutral"),
    ] * 20
    weights_df = term_weights.learn_term_weights(
        create_labeled_df(*((*example, 0) for example in examples))
    )
    expected = {
        term: weight for term, (_, weight) in plain.fit_ridge_weights(examples).items()
    }
    assert dict(rows(weights_df, "term", "weight")) == pytest.approx(
        expected, abs=0.005
    )


def test_term_weights_with_single_label():
    weights_df = term_weights.learn_term_weights(
        create_labeled_df(*[("Zork zork", "positive", 0)] * 10)
    )
    assert_same_rows(rows(weights_df), [("zork", 10, 0.5)])


@pytest.mark.parametrize(
    ("kind", "steps", "broadcast_bytes"),
    [("sample", 10, 10**8), ("awkward", 10, 10**8), ("awkward", 3, 0)],
)
def test_propagation_matches_reference_implementation(
    spark, dataset, monkeypatch, kind, steps, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    data = Dataset(spark, dataset(kind))
    posts_df = data.table("stored_posts")
    terms_df = data.table("sentiment_lexicon")
    expected = plain.propagate_sentiment(
        column(posts_df, "text"), plain.group_weights_by_kind(rows(terms_df)), steps
    )
    assert_same_rows(rows(propagate_term_polarity(posts_df, terms_df, steps)), expected)


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_user_segmentation_converges(spark, dataset, kind):
    posts_df = stored_posts(spark, dataset(kind))
    labels_by_user = defaultdict(list)
    clusters = defaultdict(list)
    for user, score in rows(posts_df, "user", "sentiment_score"):
        labels_by_user[user].append(plain.label(score))
    for user, positive, negative, segment, *centroid in rows(segment_users(posts_df)):
        labels = labels_by_user.pop(user)
        assert [positive, negative] == [
            labels.count(label) / len(labels) for label in ("positive", "negative")
        ]
        clusters[segment, tuple(centroid)].append((positive, negative))
    assert not labels_by_user and sorted(segment for segment, _ in clusters) == [
        0,
        1,
        2,
        3,
    ]
    for (_, centroid), points in clusters.items():
        assert math.dist(centroid, list(map(fmean, zip(*points, strict=True)))) <= 0.01
        for point in points:
            min_distance = min(
                math.dist(point, other_centroid) for _, other_centroid in clusters
            )
            assert math.dist(point, centroid) <= min_distance + 1e-6


def test_segment_count_does_not_exceed_distinct_points():
    posts_df = posts(
        post(user="a", score=1.0), post(user="b", score=0.5), post(user="c", score=-1.0)
    )
    assert rows(segment_users(posts_df), "user", "segment") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]
