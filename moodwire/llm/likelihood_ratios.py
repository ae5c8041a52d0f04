"""Hashed n-gram log-likelihood ratios of a trusted target to a raw corpus (after Xie et al., 2023).

Two feature sets are counted in a single pass. Unigrams and bigrams hashed into a small number of
buckets capture writing style. A few abusive words barely affect that mean, so single words are also
hashed into a larger number of buckets. Only the buckets that are strongly underrepresented in the
target contribute to this second score, ``shunned_score``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import mix64, parent_indices
from moodwire.llm.frames import Batches, tree_aggregate
from moodwire.llm.texts import Texts, byte_classes, byte_sizes, slice_by_size

# Weights are fixed-point integers so that their sums do not depend on the partitioning.
FULL_WEIGHT = 1 << 16

_NGRAM_PRIOR = 4
_WORD_PRIOR = 0.5
# Only the part of a word's log-ratio below this cutoff counts, and only if the word occurs in at
# least _MIN_TOXIC_DOCS toxic documents. Without that minimum, the words of any frequently quoted
# but unlabelled passage would be penalized.
_CHANCE_LOG_RATIO = -1.5
_MIN_TOXIC_DOCS = 3
_ERROR_TOLERANCE = 0.01

_WORD_AND_PUNCTUATION_CLASSES = byte_classes(
    rb"[0-9a-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)
_COUNT_COLUMNS = ("raw", "target", "witnesses")


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-ratios and minimum passing scores for n-grams and underrepresented words."""

    log_ratios: np.ndarray
    threshold: float = -np.inf
    shunned_log_ratios: np.ndarray = field(default_factory=lambda: np.zeros(1))
    shunned_threshold: float = -np.inf

    def score(self, texts: Texts) -> dict[str, np.ndarray]:
        """Return each text's mean n-gram and word log-ratios, or 0 if it has no tokens."""
        words, ngrams = _extract_words_and_ngrams(texts)
        return {
            "quality_score": ngrams.means(self.log_ratios, len(texts)),
            "shunned_score": words.means(self.shunned_log_ratios, len(texts)),
        }


def estimate_log_ratios(
    docs: DataFrame, ngram_buckets: int, word_buckets: int
) -> QualityModel:
    """Fit a model on ``text``, weighting rows by ``weight`` and leaving the thresholds unset.

    ``in_target`` flags the trusted training documents, and ``witness`` flags the toxic ones.
    """
    counts = _count_features(docs, ngram_buckets, word_buckets) / FULL_WEIGHT
    (raw, target, _), (raw_words, target_words, toxic_doc_freqs) = np.hsplit(
        counts, [ngram_buckets]
    )
    penalties = np.minimum(
        _log_ratios(raw_words, target_words, _WORD_PRIOR) - _CHANCE_LOG_RATIO, 0
    )
    return QualityModel(
        log_ratios=_log_ratios(raw, target, _NGRAM_PRIOR),
        shunned_log_ratios=np.where(
            toxic_doc_freqs.round() >= _MIN_TOXIC_DOCS, penalties, 0
        ),
    )


def select_threshold(
    scored: DataFrame,
    score_col: str,
    is_good: Column,
    is_bad: Column,
    false_rejection_cost: float,
) -> float:
    """Return the midpoint of the thresholds with near-minimal weighted error.

    Using the midpoint makes the result robust to an occasional noisy label. Scores are rounded to
    limit the histogram to a few thousand rows.
    """
    histogram = (
        scored.filter(is_good | is_bad)
        .groupBy(F.round(score_col, 3).alias("score"))
        .agg(
            *(
                F.zeroifnull(F.sum(F.when(cond, F.col("weight"))))
                for cond in (is_good, is_bad)
            )
        )
        .toArrow()
        .sort_by("score")
    )
    scores, good_counts, bad_counts = (
        column.to_numpy() for column in histogram.columns
    )
    if not (good_counts.sum() and bad_counts.sum()):
        return -np.inf
    gains = np.cumsum(
        bad_counts / bad_counts.sum()
        - false_rejection_cost * good_counts / good_counts.sum()
    )
    if gains.max() <= _ERROR_TOLERANCE:
        return -np.inf
    best = np.flatnonzero(gains >= gains.max() - _ERROR_TOLERANCE)
    return float(scores[best[0]] + scores[best[-1] + 1]) / 2


@dataclass(frozen=True)
class _Grams:
    """Hashed words or n-grams, each paired with the index of its source text."""

    text: np.ndarray
    hashes: np.ndarray

    def buckets(self, n_buckets: int) -> np.ndarray:
        return self.hashes.view(np.int64) & (n_buckets - 1)

    def means(self, values: np.ndarray, n_texts: int) -> np.ndarray:
        sums = np.bincount(self.text, values[self.buckets(len(values))], n_texts)
        return sums / np.maximum(np.bincount(self.text, minlength=n_texts), 1)

    def add_to(self, counts: np.ndarray, weights: np.ndarray) -> None:
        np.add.at(counts, self.buckets(len(counts)), weights[self.text])

    def once_each(self, text_mask: np.ndarray) -> "_Grams":
        """Return the distinct n-grams of each text selected by ``text_mask``."""
        idx = np.flatnonzero(text_mask[self.text])
        idx = idx[
            np.unique(self.hashes[idx] + mix64(self.text[idx]), return_index=True)[1]
        ]
        return _Grams(self.text[idx], self.hashes[idx])


def _extract_words_and_ngrams(texts: Texts) -> tuple[_Grams, _Grams]:
    """Return (unigrams, unigrams plus bigrams), treating words and punctuation runs as tokens."""
    tokens = texts.lowered().words(_WORD_AND_PUNCTUATION_CLASSES)
    text_ids = parent_indices(tokens.counts)
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = (mix64(tokens.hashes[:-1]) + tokens.hashes[1:])[same_text]
    ngrams = _Grams(
        np.append(text_ids, text_ids[1:][same_text]), np.append(tokens.hashes, bigrams)
    )
    return _Grams(text_ids, tokens.hashes), ngrams


def _log_ratios(raw: np.ndarray, target: np.ndarray, prior: float) -> np.ndarray:
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + prior) / (expected + prior))


def _count_features(
    docs: DataFrame, ngram_buckets: int, word_buckets: int
) -> np.ndarray:
    """Return a row of weighted counts per :data:`_COUNT_COLUMNS` entry.

    Each row holds the n-gram buckets followed by the word buckets.
    """
    shape = (len(_COUNT_COLUMNS), ngram_buckets + word_buckets)

    def count_partition(batches: Batches) -> pa.Table:
        counts = np.zeros(shape, np.int64)
        (raw, target, _), (raw_words, target_words, toxic_doc_freqs) = np.hsplit(
            counts, [ngram_buckets]
        )
        chunks = (
            batch[part]
            for batch in batches
            for part in slice_by_size(byte_sizes(batch["text"]))
        )
        for chunk in chunks:
            weight, in_target, is_toxic = (
                chunk[name].to_numpy(zero_copy_only=False)
                for name in ("weight", "in_target", "witness")
            )
            words, ngrams = _extract_words_and_ngrams(Texts.of(chunk["text"]))
            ngrams.add_to(raw, weight)
            ngrams.add_to(target, weight * in_target)
            words.add_to(raw_words, weight)
            words.add_to(target_words, weight * in_target)
            words.once_each(is_toxic).add_to(toxic_doc_freqs, weight)
        return pa.table(list(counts), _COUNT_COLUMNS)

    def merge_counts(tables: Iterator[pa.Table]) -> pa.Table:
        return pa.table(
            list(sum(map(_stack_columns, tables), np.zeros(shape, np.int64))),
            _COUNT_COLUMNS,
        )

    return _stack_columns(
        tree_aggregate(
            docs.select("text", "weight", "in_target", "witness"),
            count_partition,
            merge_counts,
        )
    )


def _stack_columns(table: pa.Table) -> np.ndarray:
    return np.stack([column.to_numpy() for column in table.columns])
