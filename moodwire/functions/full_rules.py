"""The complete VADER rule set, for compatibility with historical scores from NLTK's analyser.

Extends :mod:`moodwire.functions.rules` with emoticons, idioms, "kind of", "least" and
"never so". It also reproduces that analyser's quirks to keep scores consistent: a word next
to unusual punctuation is not recognised, and a repeated word is scored in the context of its
first occurrence.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.expressions import build_map_lookup, let
from moodwire.functions.rules import (
    NEGATION_FACTOR,
    Passage,
    WeightLookup,
    fold_preceding_tokens,
    normalize_score,
)
from moodwire.functions.text import PUNCTUATION, WHITESPACE_CHARS

# Built-in English word lists, extended by the lexicon's boosters and negators.
BOOSTER_STRENGTH = 0.293
INTENSIFIERS = """
    absolutely amazingly awfully completely considerably decidedly deeply effing enormously
    entirely especially exceptionally extremely fabulously flippin flipping frickin fricking
    friggin frigging fucking fully greatly hella highly hugely incredibly intensely majorly more
    most particularly purely quite really remarkably so substantially thoroughly totally
    tremendously uber unbelievably unusually utterly very
""".split()
DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginally occasionally partly scarcely
    slightly somewhat sort-of sorta sortof
""".split()
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")
NEGATORS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt
    mightnt mustnt neednt neither never none nope nor not nothing nowhere oughtnt rarely seldom
    shant shouldnt uh-uh uhuh wasnt werent without wont wouldnt
""".split()
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}
# Punctuation that is stripped when it appears on only one side of a word.
DETACHABLE_PUNCTUATION = """. ! ? , ; : - ' " !! !!! ?? ??? ?!? !?! ?!?! !?!?""".split()
# "never so good" intensifies rather than negates; less so when "never" is one token further back.
NEAR_STRESS, FAR_STRESS = 1.5, 1.25

# Candidate idiom spans as inclusive (start, end) offsets from a token, in priority order.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
_PHRASE_ENDS = sorted({phrase.split()[-1] for phrase in (*IDIOMS, *DAMPENING_PHRASES)})

_ASCII_SPACE = rf"{WHITESPACE_CHARS}\x1C\x1D\x1E\x1F"
_NON_ASCII_SPACE = r"[^\x00-\x7F](?<=\p{IsWhite_Space})"
_PUNCTUATION_MARK = f"(?:{'|'.join(map(re.escape, DETACHABLE_PUNCTUATION))})"
_WORD = f"[^{_ASCII_SPACE}{PUNCTUATION}]{{2,}}+"
_NON_SPACE = f"[^{_ASCII_SPACE}]"
# Captures a token of 2+ characters. For a word with punctuation on one side, captures the word.
_TOKEN = (
    f"(?:{_PUNCTUATION_MARK}(?={_WORD}(?!{_NON_SPACE})))?"
    f"({_WORD}(?={_PUNCTUATION_MARK}(?!{_NON_SPACE}))|{_NON_SPACE}{{2,}}+){_NON_SPACE}*+"
)


def tokenize_with_emoticons(text: Column) -> Column:
    """Split on any whitespace and strip punctuation from words, preserving emoticons."""
    normalized_text = F.regexp_replace(
        F.coalesce(text, F.lit("")), _NON_ASCII_SPACE, " "
    )
    return F.regexp_extract_all(normalized_text, F.lit(_TOKEN), 1)


def full_compound_score(text: Column, weight_lookup: WeightLookup) -> Column:
    """Compute the compound score in [-1, 1] using the complete rule set. Null text scores 0."""
    total = Passage.read(
        tokenize_with_emoticons(text),
        lambda passage: _RuleEvaluator(passage, weight_lookup).total(),
    )
    return normalize_score(total, text)


class _RuleEvaluator:
    """Applies the VADER rules to one passage. Token positions are zero-based index columns."""

    def __init__(self, passage: Passage, weight_lookup: WeightLookup):
        self._passage = passage
        self._weight_of = weight_lookup
        self._idiom = build_map_lookup(IDIOMS, "DOUBLE")
        self._listed_booster = build_map_lookup(
            dict.fromkeys(INTENSIFIERS, BOOSTER_STRENGTH)
            | dict.fromkeys(DAMPENERS, -BOOSTER_STRENGTH),
            "DOUBLE",
        )

    def total(self) -> Column:
        passage = self._passage

        def score_token(weight: Column, pos: Column) -> Column:
            first_occurrence = (
                F.array_position(passage.written, F.get(passage.written, pos)) - 1
            )
            valence = let(
                first_occurrence.cast("int"),
                lambda first_pos: self._judge(weight, first_pos),
            )
            return F.when(
                weight.isNotNull(), valence * passage.contrast(pos)
            ).otherwise(0.0)

        weights = F.transform(
            passage.words, lambda word: self._weight_of("valence", word)
        )
        return F.aggregate(
            F.transform(weights, score_token), F.lit(0.0), lambda acc, x: acc + x
        )

    def _judge(self, weight: Column, pos: Column) -> Column:
        word_at = self._passage.word
        is_modifier = self._booster(pos).isNotNull() | (
            (word_at(pos) == "kind") & (word_at(pos + 1) == "of")
        )
        modified_valence = fold_preceding_tokens(
            weight + _polarity_sign(weight) * self._passage.emphasis(pos),
            lambda valence, distance, damping: self._modify(
                valence, pos, distance, damping
            ),
        )
        phrase_valence = let(
            modified_valence, lambda valence: self._apply_phrases(valence, pos)
        )
        return F.when(is_modifier, 0.0).otherwise(
            phrase_valence * self._least_factor(pos)
        )

    def _modify(
        self, valence: Column, pos: Column, distance: Column, damping: Column
    ) -> Column:
        prev_pos = pos - distance
        strength = self._booster(prev_pos) * F.when(valence < 0, -1.0).otherwise(1.0)
        boost = (
            strength + _polarity_sign(valence) * self._passage.emphasis(prev_pos)
        ) * damping
        factor = (
            F.when((distance == 2) & self._never_so(prev_pos), NEAR_STRESS)
            .when(
                (distance == 3) & (self._never_so(prev_pos) | self._so(pos - 1)),
                FAR_STRESS,
            )
            .when(self._negates(prev_pos), NEGATION_FACTOR)
            .otherwise(1.0)
        )
        modified_valence = (valence + F.coalesce(boost, F.lit(0.0))) * factor
        return F.when(self._is_plain(prev_pos), modified_valence).otherwise(valence)

    def _apply_phrases(self, valence: Column, pos: Column) -> Column:
        idiom_valences = [
            self._idiom(self._phrase(pos, *span)) for span in _IDIOM_SPANS
        ]
        dampener_matches = [
            self._phrase(pos, start, start + 1).isin(*DAMPENING_PHRASES)
            for start in (-3, -2)
        ]
        penalty = F.when(
            dampener_matches[0] | dampener_matches[1], BOOSTER_STRENGTH
        ).otherwise(0.0)
        # Building the span strings is expensive, so skip it unless a phrase's last word is nearby.
        context_tokens = F.slice(
            self._passage.written, F.greatest(pos - 1, F.lit(1)), 5
        )
        has_phrase_end = F.exists(
            context_tokens, lambda token: token.isin(_PHRASE_ENDS)
        )
        phrase_valence = F.coalesce(*idiom_valences, valence) - penalty
        return F.when(
            has_phrase_end & self._is_plain(pos - 3), phrase_valence
        ).otherwise(valence)

    def _least_factor(self, pos: Column) -> Column:
        word_at = self._passage.word
        return (
            F.when(word_at(pos - 2).isin("at", "very"), 1.0)
            .when(
                (word_at(pos - 1) == "least") & self._is_plain(pos - 1), NEGATION_FACTOR
            )
            .otherwise(1.0)
        )

    def _phrase(self, pos: Column, start: int, end: int) -> Column:
        """Join a span's tokens in their original case, or return null if it is out of bounds."""
        tokens = [
            F.get(self._passage.written, pos + offset)
            for offset in range(start, end + 1)
        ]
        return F.when(
            tokens[0].isNotNull() & tokens[-1].isNotNull(), F.concat_ws(" ", *tokens)
        )

    def _is_plain(self, pos: Column) -> Column:
        """Return whether a token exists at ``pos`` and has no valence in the lexicon."""
        return (pos >= 0) & self._weight_of("valence", self._passage.word(pos)).isNull()

    def _booster(self, pos: Column) -> Column:
        word = self._passage.word(pos)
        return F.coalesce(self._weight_of("booster", word), self._listed_booster(word))

    def _negates(self, pos: Column) -> Column:
        word = self._passage.word(pos)
        in_lexicon = self._weight_of("negator", word).isNotNull()
        return in_lexicon | word.isin(*NEGATORS) | word.contains("n't")

    def _so(self, pos: Column) -> Column:
        return F.get(self._passage.written, pos).isin("so", "this")

    def _never_so(self, pos: Column) -> Column:
        return (F.get(self._passage.written, pos) == "never") & self._so(pos + 1)


def _polarity_sign(valence: Column) -> Column:
    return F.when(valence > 0, 1.0).otherwise(-1.0)
