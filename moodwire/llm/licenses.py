"""Licence detection with a positional inverted index of the templates' rarest words.

Each posting maps a rare word to a template and a position within it, so every occurrence in a file
votes for a (template, start offset) candidate. Only candidates with enough votes are aligned with
the text and checked for key phrases. The corpus is scanned once, without a shuffle.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import HashTable, parent_indices, concat_ranges, run_start_mask
from moodwire.llm.frames import make_text_udf, expand_struct
from moodwire.llm.license_templates import TEMPLATES, LicenseTemplate
from moodwire.llm.texts import ALPHANUMERIC, Texts, WordSpans, to_struct_list_array

MIN_SCORE = 0.8
SLACK_WORDS = 6

_INDEXED_WEIGHT = 0.6
_ROUNDING_TOLERANCE = 1e-6
_MATCHES_SCHEMA = """
    n_words BIGINT,
    license_matches
        ARRAY<STRUCT<label: STRING, template: STRING, first_word: BIGINT, score: DOUBLE>>
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
    slack: int = SLACK_WORDS,
) -> DataFrame:
    """Detect licence names and notices in each text.

    Text is tokenized into alphanumeric words with ASCII lowercasing, so comment markers and line
    breaks are ignored. A match's score is the fraction of template words found within ``slack``
    words of their expected position, weighted by IDF across the templates. A name must match
    exactly and is reported at every occurrence; a notice must reach ``min_score`` and contain its
    key phrases. Adds these columns:

    * ``n_words``, and ``license_matches`` (``label``, ``template``, zero-based ``first_word``,
      ``score``) ordered by position in the text;
    * ``licenses``, the sorted distinct labels, and ``license_score``, the highest match score.

    Texts without matches, including null and empty texts, get empty arrays and a score of 0.
    """
    index = LicenseIndex(templates, min_score, slack)
    docs = expand_struct(
        docs, make_text_udf(docs.sparkSession, index.scan, _MATCHES_SCHEMA)("text")
    )
    matches = F.col("license_matches")
    return docs.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(matches["label"])),
            "license_score": F.coalesce(F.array_max(matches["score"]), F.lit(0.0)),
        }
    )


class LicenseIndex:
    """Positional inverted index of each template's highest-IDF words."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_score: float, slack: int
    ):
        words = _tokenize_words(Texts.of([template.text for template in templates]))
        if not len(templates) or not words.counts.all():
            raise ValueError("there must be templates, and each must have words")
        vocabulary, tokens = np.unique(words.hashes, return_inverse=True)
        self._vocabulary = HashTable.of(vocabulary)
        doc_freqs = np.bincount(
            np.unique([tokens, parent_indices(words.counts)], axis=1)[0]
        )
        idf = np.log1p(len(templates) / doc_freqs)
        self._patterns = [
            _CompiledTemplate(
                template, ids, idf[ids], self._key_phrases(template), min_score, slack
            )
            for template, ids in zip(
                templates, np.split(tokens, words.offsets[1:-1]), strict=True
            )
        ]
        postings = sorted(
            (pattern.tokens[position], template_id, position, pattern.weights[position])
            for template_id, pattern in enumerate(self._patterns)
            for position in pattern.rare_places
        )
        terms, self._template, self._place, self._weight = map(
            np.array, zip(*postings, strict=True)
        )
        self._first_posting = np.searchsorted(terms, np.arange(len(vocabulary) + 1))

    def scan(self, texts: Texts) -> dict:
        """Return the word count and licence matches for each text."""
        words = _tokenize_words(texts)
        tokens = self._vocabulary.get(words.hashes)
        matches: list[_Match] = []
        for text_id, template_id, start in self._candidates(words, tokens):
            pattern = self._patterns[template_id]
            span = slice(*words.offsets[text_id : text_id + 2])
            match = _Match(
                text_id,
                max(start, 0),
                template_id,
                *pattern.verify(tokens[span], start),
            )
            if not match.score:
                continue
            # Slack lets a notice match at several nearby offsets, so keep only the best match.
            if matches and match.follows(matches[-1], 2 * pattern.slack):
                match = max(
                    matches.pop(), match, key=lambda m: (m.score, m.exactly_placed)
                )
            matches.append(match)

        matches.sort()
        templates = [self._patterns[match.template].template for match in matches]
        matches_by_text = to_struct_list_array(
            np.searchsorted(
                [match.text for match in matches], np.arange(len(texts) + 1)
            ),
            label=pa.array([template.label for template in templates], pa.string()),
            template=pa.array([template.name for template in templates], pa.string()),
            first_word=pa.array([match.first_word for match in matches], pa.int64()),
            score=pa.array([match.score for match in matches], pa.float64()),
        )
        return {"n_words": words.counts, "license_matches": matches_by_text}

    def _candidates(self, words: WordSpans, tokens: np.ndarray) -> list[list[int]]:
        """Return the sorted (text, template, start offset) candidates that have enough votes."""
        hits = np.flatnonzero(tokens >= 0)
        counts = np.diff(self._first_posting)[tokens[hits]]
        postings = concat_ranges(self._first_posting[tokens[hits]], counts)
        hits = np.repeat(hits, counts)
        text_ids = words.text_of(hits)
        template_ids = self._template[postings]
        starts = hits - words.offsets[text_ids] - self._place[postings]

        keys = ((text_ids * len(self._patterns) + template_ids) << 32) + starts
        order = np.argsort(keys)
        keys = keys[order]
        cum_votes = np.append(0, np.cumsum(self._weight[postings[order]]))
        slack = np.array([pattern.slack for pattern in self._patterns])[
            template_ids[order]
        ]
        min_votes = np.array([pattern.least_votes for pattern in self._patterns])[
            template_ids[order]
        ]
        window_votes = cum_votes[np.searchsorted(keys, keys + slack, "right")]
        window_votes -= cum_votes[np.searchsorted(keys, keys - slack)]
        selected = order[
            run_start_mask(keys) & (window_votes >= min_votes - _ROUNDING_TOLERANCE)
        ]
        return np.column_stack(
            [text_ids[selected], template_ids[selected], starts[selected]]
        ).tolist()

    def _key_phrases(self, template: LicenseTemplate) -> list[np.ndarray]:
        words = _tokenize_words(Texts.of(template.key_phrases))
        tokens = self._vocabulary.get(words.hashes)
        return [tokens[start:end] for start, end in pairwise(words.offsets)]


class _Match(NamedTuple):
    text: int
    first_word: int
    template: int
    score: float
    exactly_placed: int

    def follows(self, other: "_Match", max_distance: int) -> bool:
        """Check for the same text and template, at most ``max_distance`` words after ``other``."""
        same_key = (self.text, self.template) == (other.text, other.template)
        return same_key and self.first_word - other.first_word <= max_distance


class _CompiledTemplate:
    """A template encoded as token ids, with its weights and match thresholds."""

    def __init__(
        self,
        template: LicenseTemplate,
        tokens,
        idf,
        phrases,
        min_score: float,
        slack: int,
    ):
        if not all(
            len(phrase) and _contains_phrase(tokens, phrase) for phrase in phrases
        ):
            raise ValueError(f"a key phrase of {template.name!r} is not in its text")
        self.template = template
        self.tokens = tokens
        self.weights = idf / idf.sum()
        self._phrases = phrases
        self._min_score, self.slack = (min_score, slack) if phrases else (1.0, 0)

        # A match can miss at most 1 - min_score of the total weight, so its votes must cover the
        # rest of the indexed weight.
        rarest_first = np.argsort(-self.weights, kind="stable")
        cum_weights = np.cumsum(self.weights[rarest_first])
        target_weight = max(
            _INDEXED_WEIGHT, 1 - self._min_score + 2 * _ROUNDING_TOLERANCE
        )
        self.rare_places = rarest_first[
            : max(np.searchsorted(cum_weights, target_weight) + 1, 2)
        ]
        self.least_votes = self.weights[self.rare_places].sum() - (1 - self._min_score)

    def verify(self, doc_tokens: np.ndarray, start: int) -> tuple[float, int]:
        """Return the score at ``start`` (0 if rejected) and the number of exactly aligned words."""
        indices = np.arange(start - self.slack, start + len(self.tokens) + self.slack)
        region = np.where(
            (indices >= 0) & (indices < len(doc_tokens)),
            doc_tokens.take(indices, mode="clip"),
            -1,
        )
        hits_by_shift = sliding_window_view(region, len(self.tokens)) == self.tokens
        score = round(float(self.weights[hits_by_shift.any(axis=0)].sum()), 6)
        has_phrases = all(_contains_phrase(region, phrase) for phrase in self._phrases)
        return (
            score if has_phrases and score >= self._min_score else 0.0
        ), hits_by_shift[self.slack].sum()


def _tokenize_words(texts: Texts) -> WordSpans:
    return texts.lowered().words(ALPHANUMERIC)


def _contains_phrase(tokens: np.ndarray, phrase: np.ndarray) -> bool:
    fits = len(phrase) <= len(tokens)
    return (
        fits and (sliding_window_view(tokens, len(phrase)) == phrase).all(axis=1).any()
    )
