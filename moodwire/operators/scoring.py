"""Scorers that add or replace ``sentiment_score`` on a DataFrame with a text column."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.full_rules import full_compound_score, tokenize_with_emoticons
from moodwire.functions.labels import is_negative, is_positive
from moodwire.functions.rules import compound_score
from moodwire.functions.text import lowercase_array, sentences, words
from moodwire.operators.joins import fits_broadcast
from moodwire.operators.lexicon import Lexicon

Scorer = Callable[[DataFrame], DataFrame]
TextScorer = Callable[[str], float | None]


def lexicon_scorer(lexicon: Lexicon, text_col: str = "text") -> Scorer:
    """Build a lexicon scorer with rules for caps, boosters, negation, contrast and punctuation."""
    text = F.col(text_col)
    lookup_terms = words(text)
    score = compound_score(text, lexicon.weight_of)
    return lambda rows: lexicon.with_columns(
        rows, lookup_terms, {"sentiment_score": score}
    )


def full_rules_scorer(lexicon: Lexicon, text_col: str = "text") -> Scorer:
    """Build a scorer with the full rule set, which adds idioms, emoticons and special cases."""
    text = F.col(text_col)
    lookup_terms = lowercase_array(tokenize_with_emoticons(text))
    score = full_compound_score(text, lexicon.weight_of)
    return lambda rows: lexicon.with_columns(
        rows, lookup_terms, {"sentiment_score": score}
    )


def build_custom_scorer(
    make_scorer: Callable[[], TextScorer], text_col: str = "text"
) -> Scorer:
    """Build a scorer from a user-supplied function that maps a text to a score.

    ``make_scorer`` runs once per task, so an expensive model is not loaded per row or per Arrow
    batch. A null text, an error from the function, or a null or NaN result scores 0 for that
    row only. An error from ``make_scorer`` itself fails the job.
    """
    make_batch_scorer = _make_batch_scorer_factory(make_scorer)

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(make_batch_scorer(), batches)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    score_udf = score_batches.asNondeterministic()
    return lambda rows: rows.withColumn("sentiment_score", score_udf(text_col))


def build_custom_lexicon_scorer(
    make_scorer: Callable[[Mapping[str, float]], TextScorer],
    tokenize: Callable[[str], Iterable[str]],
    terms: DataFrame,
    text_col: str = "text",
) -> Scorer:
    """Like :func:`build_custom_scorer`, for a function using valences from a lexicon of any size.

    ``make_scorer`` receives all valences if they are small enough to broadcast. Otherwise they
    are joined to the terms that ``tokenize`` returns for each text, and ``make_scorer`` is called
    per Arrow batch with only the matches. If ``tokenize`` raises, that text yields no terms.
    """
    valences = terms.filter(F.col("kind") == "valence").select("term", "kind", "weight")
    if fits_broadcast(valences):
        broadcast_valences = terms.sparkSession.sparkContext.broadcast(
            dict(valences.drop("kind").collect())
        )
        return build_custom_scorer(
            lambda: make_scorer(broadcast_valences.value), text_col
        )
    lexicon = Lexicon(valences, inline_limit=0)
    make_batch_scorer = _make_batch_scorer_factory(make_scorer)

    @F.udf("array<string>", useArrow=True)
    def extract_terms(text):
        try:
            return [] if text is None else sorted(set(tokenize(text)))
        except Exception:
            return []

    @F.arrow_udf("double")
    def score_batch(
        texts: pa.Array, lookup_terms: pa.Array, weights: pa.Array
    ) -> pa.Array:
        pairs = zip(
            lookup_terms.flatten().to_pylist(),
            weights.flatten().to_pylist(),
            strict=True,
        )
        return make_batch_scorer(
            {term: weight for term, weight in pairs if weight is not None}
        )(texts)

    def score(rows: DataFrame) -> DataFrame:
        lookup_terms = F.col("_asked")
        weights = F.transform(
            lookup_terms, lambda word: lexicon.weight_of("valence", word)
        )
        rows = rows.withColumn("_asked", extract_terms(text_col))
        rows = lexicon.with_columns(rows, lookup_terms, {"_weights": weights})
        scores = score_batch.asNondeterministic()(text_col, lookup_terms, "_weights")
        return rows.withColumn("sentiment_score", scores).drop("_asked", "_weights")

    return score


def _make_batch_scorer_factory(
    make_scorer: Callable[..., TextScorer],
) -> Callable[..., Callable]:
    """Wrap ``make_scorer`` so its scorers take an Arrow array and return 0 for rows that fail.

    The functions are nested so they are pickled by value and executors do not need this package.
    """

    def score_or_zero(score_text: TextScorer, text: str | None) -> float:
        try:
            score = 0.0 if text is None else float(score_text(text))
        except Exception:
            return 0.0
        return 0.0 if math.isnan(score) else score

    def make_batch_scorer(*args) -> Callable[[pa.Array], pa.Array]:
        score = partial(score_or_zero, make_scorer(*args))
        return lambda texts: pa.array(map(score, texts.to_pylist()), pa.float64())

    return make_batch_scorer


def score_sentiment(
    rows: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`lexicon_scorer` to a batch or streaming DataFrame."""
    return lexicon_scorer(lexicon, text_col)(rows)


def score_with(
    rows: DataFrame, make_scorer: Callable[[], TextScorer], text_col: str = "text"
) -> DataFrame:
    """Apply :func:`build_custom_scorer` to a batch or streaming DataFrame."""
    return build_custom_scorer(make_scorer, text_col)(rows)


def score_by_sentence(
    rows: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Score sentences separately, so a long or mixed post is not reduced to one saturated score.

    Adds the ``sentences`` count, ``min_score``, ``max_score``, ``mean_score`` and a ``mixed``
    flag for posts with both a negative and a positive sentence.
    """
    sentence_scores = F.transform(
        sentences(text_col),
        lambda sentence: compound_score(sentence, lexicon.weight_of),
    )
    scores = F.col("_scores")
    min_score = F.array_min(scores)
    max_score = F.array_max(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score)
    summary = {
        "sentences": F.size(scores),
        "min_score": min_score,
        "max_score": max_score,
        "mean_score": F.try_divide(total, F.size(scores)),
        "mixed": F.coalesce(
            is_negative(min_score) & is_positive(max_score), F.lit(False)
        ),
    }
    scored = lexicon.with_columns(rows, words(text_col), {"_scores": sentence_scores})
    return scored.withColumns(summary).drop("_scores")
