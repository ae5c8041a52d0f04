"""The lexicon scorer's rules, as expressions that run inside the JVM.

They follow the five heuristics of Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model
for Sentiment Analysis of Social Media Text" (ICWSM 2014): capitals, boosters, negation,
contrast and punctuation.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.expressions import let
from moodwire.functions.text import (
    count_character,
    is_capitals,
    lowercase_array,
    tokens,
)

# Gives the weight of a lower-case word among the terms of one kind, or null if it is not one.
WeightLookup = Callable[[str, Column], Column]

# The published strengths of the heuristics.
CAPITALS_BOOST = 0.733
NEGATION_FACTOR = -0.74
DAMPING_BY_DISTANCE = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALIZATION_ALPHA = 15

# A smaller sum is what rounding left of values that cancel; punctuation must not amplify it.
_ZERO_TOLERANCE = 1e-9


class Passage:
    """One text's tokens, with the facts about the whole text that the rules consult."""

    def __init__(self, written: Column, words: Column, facts: Column):
        self.written = written
        self.words = words
        self._facts = facts

    @classmethod
    def read(cls, written: Column, body: Callable[["Passage"], Column]) -> Column:
        """Evaluate ``body`` on an array of tokens, working out each shared fact once."""

        def with_written(as_written: Column) -> Column:
            return let(
                lowercase_array(as_written), lambda words: with_words(as_written, words)
            )

        def with_words(as_written: Column, words: Column) -> Column:
            facts = F.struct(
                (~F.forall(as_written, is_capitals)).alias("mixed_case"),
                (F.array_position(words, "but") - 1).alias("but_at"),
            )
            return let(facts, lambda known: body(cls(as_written, words, known)))

        return let(written, with_written)

    def word(self, at: Column) -> Column:
        """The lower-case token at a position, or null outside the text."""
        return F.get(self.words, at)

    def emphasis(self, at: Column) -> Column:
        """What capitals add to the token at a position: nothing if the whole text shouts."""
        stands_out = self._facts["mixed_case"] & is_capitals(F.get(self.written, at))
        return F.when(stands_out, CAPITALS_BOOST).otherwise(0.0)

    def contrast(self, at: Column) -> Column:
        """The factor for a position before or after the first "but"."""
        but_at = self._facts["but_at"]
        unaffected = (but_at < 0) | (but_at == at)
        return (
            F.when(unaffected, 1.0).when(at < but_at, BEFORE_BUT).otherwise(AFTER_BUT)
        )


def fold_preceding_tokens(
    start: Column, step: Callable[[Column, Column, Column], Column]
) -> Column:
    """Pass a value through ``step(value, distance, damping)`` for each of three earlier tokens."""
    reach = F.array(
        *(
            F.struct(F.lit(distance).alias("distance"), F.lit(damping).alias("damping"))
            for distance, damping in enumerate(DAMPING_BY_DISTANCE, start=1)
        )
    )
    return F.aggregate(
        reach, start, lambda value, at: step(value, at["distance"], at["damping"])
    )


def term_values(text: Column, weight_of: WeightLookup) -> Column:
    """The text's valence tokens in order: ``term``, its ``weight`` and its ``value`` in context."""

    def of_passage(passage: Passage) -> Column:
        def describe(weight: Column, at: Column) -> Column:
            value = _value_in_context(passage, weight_of, weight, at)
            term = passage.word(at).alias("term")
            return F.when(
                weight.isNotNull(),
                F.struct(term, weight.alias("weight"), value.alias("value")),
            )

        weights = F.transform(passage.words, lambda word: weight_of("valence", word))
        return F.filter(F.transform(weights, describe), lambda hit: hit.isNotNull())

    return Passage.read(tokens(text), of_passage)


def compound_score(text: Column, weight_of: WeightLookup) -> Column:
    """The text's sentiment from -1 to 1, to four decimals. Null scores 0."""
    return score_term_values(term_values(text, weight_of), text)


def score_term_values(terms: Column, text: Column) -> Column:
    """The score of a text whose :func:`term_values` are at hand."""
    total = F.aggregate(
        terms,
        F.lit(0.0),
        lambda so_far, term: so_far + term["value"],
        lambda whole: F.when(F.abs(whole) >= _ZERO_TOLERANCE, whole).otherwise(0.0),
    )
    return normalize_score(total, text)


def normalize_score(total: Column, text: Column) -> Column:
    """Amplify a sum of values by the text's punctuation and map it into [-1, 1]."""

    def bounded(amplified: Column) -> Column:
        return F.round(
            amplified / F.sqrt(amplified * amplified + NORMALIZATION_ALPHA), 4
        )

    def of_total(value: Column) -> Column:
        amplified = value + F.signum(value) * _punctuation_boost(text)
        return F.when(value != 0, let(amplified, bounded)).otherwise(0.0)

    return let(total, of_total)


def _value_in_context(
    passage: Passage, weight_of: WeightLookup, weight: Column, at: Column
) -> Column:
    def modify(value: Column, distance: Column, damping: Column) -> Column:
        word = passage.word(at - distance)
        booster = weight_of("booster", word)
        boost = F.signum(value) * (booster + passage.emphasis(at - distance)) * damping
        negates = weight_of("negator", word).isNotNull() | word.endswith("n't")
        return (
            F.when(booster.isNotNull(), value + boost)
            .when(negates, value * NEGATION_FACTOR)
            .otherwise(value)
        )

    stressed = weight + F.signum(weight) * passage.emphasis(at)
    return fold_preceding_tokens(stressed, modify) * passage.contrast(at)


def _punctuation_boost(text: Column) -> Column:
    def of_questions(marks: Column) -> Column:
        return (
            F.when(marks > 3, MANY_QUESTIONS_BOOST)
            .when(marks > 1, marks * QUESTION_BOOST)
            .otherwise(0.0)
        )

    exclamations = F.least(count_character(text, "!"), F.lit(MOST_EXCLAMATIONS))
    return exclamations * EXCLAMATION_BOOST + let(
        count_character(text, "?"), of_questions
    )
