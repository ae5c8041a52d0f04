"""Single-machine reference implementations for verifying Spark logic that SQL cannot express."""

import math
import re
import string
from collections import defaultdict
from statistics import fmean

import numpy as np

from moodwire.functions import full_rules

# Term-to-weight mappings for valences, boosters and negators, in that order.
Weights = list[dict[str, float]]


def group_weights_by_kind(terms: list[tuple]) -> Weights:
    kinds = ("valence", "booster", "negator")
    return [
        {term: weight for term, term_kind, weight in terms if term_kind == kind}
        for kind in kinds
    ]


def tokens(text: str | None) -> list[str]:
    stripped_tokens = (
        token.strip(string.punctuation) for token in re.split(r"(?a)\s", text or "")
    )
    return [token for token in stripped_tokens if len(token) >= 2]


def words_and_emoticons(text: str | None) -> list[str]:
    return [
        _strip_punctuation(token) for token in (text or "").split() if len(token) > 1
    ]


def word_set(text: str) -> set[str]:
    return {token.lower() for token in tokens(text)}


def label(score: float) -> str:
    return "positive" if score > 0.05 else "negative" if score < -0.05 else "neutral"


def score(text: str | None, lexicon: Weights) -> float:
    valences, boosters, negators = lexicon
    cased_tokens = tokens(text)
    words = [token.lower() for token in cased_tokens]
    caps_boosts = _compute_caps_boosts(cased_tokens)
    total = 0.0
    contrast_weights = _compute_contrast_weights(words)
    for i, word in enumerate(words):
        if word not in valences:
            continue
        valence = valences[word] + np.sign(valences[word]) * caps_boosts[i]
        for j, damping in zip(range(i - 1, -1, -1), (1, 0.95, 0.9), strict=False):
            if words[j] in boosters:
                valence += (
                    np.sign(valence) * (boosters[words[j]] + caps_boosts[j]) * damping
                )
            elif words[j] in negators or words[j].endswith("n't"):
                valence *= -0.74
        total += valence * contrast_weights[i]
    return _normalize_score(total if abs(total) >= 1e-9 else 0.0, text or "")


def compute_full_score(text: str | None, lexicon: Weights) -> float:
    valences, lexicon_boosters, lexicon_negators = lexicon
    boosters = dict.fromkeys(full_rules.INTENSIFIERS, 0.293)
    boosters |= dict.fromkeys(full_rules.DAMPENERS, -0.293) | lexicon_boosters
    negators = {*full_rules.NEGATORS, *lexicon_negators}
    cased_tokens = words_and_emoticons(text)
    words = [token.lower() for token in cased_tokens]
    caps_boosts = _compute_caps_boosts(cased_tokens)

    def get_phrase(first: int, last: int) -> str:
        return (
            " ".join(cased_tokens[first : last + 1]) if last < len(cased_tokens) else ""
        )

    def compute_valence(i: int) -> float:
        is_modifier = words[i] in boosters or words[i : i + 2] == ["kind", "of"]
        if is_modifier or words[i] not in valences:
            return 0.0
        valence = valences[words[i]]
        valence += caps_boosts[i] if valence > 0 else -caps_boosts[i]
        for j, damping in zip(range(i - 1, -1, -1), (1, 0.95, 0.9), strict=False):
            if words[j] in valences:
                continue
            if words[j] in boosters:
                boost = -boosters[words[j]] if valence < 0 else boosters[words[j]]
                valence += (
                    boost + (caps_boosts[j] if valence > 0 else -caps_boosts[j])
                ) * damping
            is_never_so = get_phrase(j, j + 1) in ("never so", "never this")
            if j == i - 2 and is_never_so:
                valence *= 1.5
            elif j == i - 3 and (is_never_so or cased_tokens[i - 1] in ("so", "this")):
                valence *= 1.25
            elif words[j] in negators or "n't" in words[j]:
                valence *= -0.74
        if i >= 3 and words[i - 3] not in valences:
            for first, last in (
                (-3, -2),
                (-3, -1),
                (-2, -1),
                (-2, 0),
                (-1, 0),
                (0, 1),
                (0, 2),
            ):
                valence = full_rules.IDIOMS.get(
                    get_phrase(i + first, i + last), valence
                )
            if {get_phrase(i - 3, i - 2), get_phrase(i - 2, i - 1)} & {
                *full_rules.DAMPENING_PHRASES
            }:
                valence -= 0.293
        preceding_words = ["", "", *words[:i]]
        is_negated_by_least = preceding_words[-1] == "least" and preceding_words[
            -2
        ] not in ("at", "very")
        return valence * -0.74 if is_negated_by_least else valence

    total = 0.0
    contrast_weights = _compute_contrast_weights(words)
    for i, token in enumerate(cased_tokens):
        total += compute_valence(cased_tokens.index(token)) * contrast_weights[i]
    return _normalize_score(total, text or "")


def propagate_sentiment(
    texts: list[str], lexicon: Weights, iterations: int
) -> list[tuple]:
    valences, boosters, negators = lexicon
    posts = [
        terms for text in texts if (terms := word_set(text) - {*boosters, *negators})
    ]
    term_scores, post_scores_by_term = defaultdict(float, valences), {}
    for _ in range(iterations):
        post_scores_by_term = defaultdict(list)
        for terms in posts:
            post_score = fmean(term_scores[term] for term in terms)
            for term in terms.difference(valences):
                post_scores_by_term[term].append(post_score)
        term_scores.update(
            {term: fmean(scores) for term, scores in post_scores_by_term.items()}
        )
    return [
        (term, len(scores), term_scores[term])
        for term, scores in post_scores_by_term.items()
    ]


def fit_ridge_weights(
    labeled_posts: list[tuple[str, str]],
) -> dict[str, tuple[int, float]]:
    posts = [word_set(text) for text, _ in labeled_posts]
    terms = sorted(
        term for term in set().union(*posts) if sum(term in p for p in posts) >= 5
    )
    features = np.array(
        [[term in post for term in terms] for post in posts], dtype=float
    )
    targets = [
        {"positive": 1, "neutral": 0, "negative": -1}[sentiment]
        for _, sentiment in labeled_posts
    ]
    weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(terms)), features.T @ targets
    )
    return dict(
        zip(terms, zip(features.sum(axis=0), weights, strict=True), strict=True)
    )


def _compute_caps_boosts(cased_tokens: list[str]) -> list[float]:
    is_all_caps = all(token.isupper() for token in cased_tokens)
    return [
        0.733 if token.isupper() and not is_all_caps else 0.0 for token in cased_tokens
    ]


def _compute_contrast_weights(words: list[str]) -> list[float]:
    if "but" not in words:
        return [1.0] * len(words)
    but_index = words.index("but")
    return [0.5] * but_index + [1.0] + [1.5] * (len(words) - but_index - 1)


def _normalize_score(total: float, text: str) -> float:
    question_marks = text.count("?")
    boost = 0.292 * min(text.count("!"), 4) + {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(
        question_marks, 0.96
    )
    total += np.sign(total) * boost
    return round(float(total / math.sqrt(total * total + 15)), 4)


def _strip_punctuation(token: str) -> str:
    for mark in full_rules.DETACHABLE_PUNCTUATION:
        for word in token.removeprefix(mark), token.removesuffix(mark):
            if len(word) > 1 and not set(word) & set(string.punctuation):
                return word
    return token
