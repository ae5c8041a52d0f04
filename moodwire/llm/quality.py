"""Quality filtering with length and repetition rules and hashed log-likelihood ratios.

Two multinomials over hashed n-grams are estimated in one pass: one from trusted documents and one
from the whole corpus. A document's score is its log-likelihood ratio per n-gram. The model has a
fixed size and is broadcast, so scoring requires no shuffle.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import (
    coverage_mask,
    mix64,
    parent_indices,
    run_start_mask,
    segment_sums,
)
from moodwire.llm.frames import make_text_udf, expand_struct
from moodwire.llm.likelihood_ratios import (
    FULL_WEIGHT,
    QualityModel,
    select_threshold,
    estimate_log_ratios,
)
from moodwire.llm.texts import NOT_SPACE, Texts, WordSpans, byte_classes
from moodwire.operators.joins import join_lookup
from moodwire.workspace import truncate_lineage

BUCKET_BITS = 14
WORD_BUCKET_BITS = 18
MAX_LABELS = 200_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_HOLDOUT_MODULUS = 3
# Weight of the false rejection rate on trusted texts relative to the miss rate on junk or toxic ones.
_FALSE_REJECTION_COST_VS_JUNK = 4
_FALSE_REJECTION_COST_VS_TOXIC = 40

_WORD_CHARACTER = byte_classes(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_classes(rb"[#*$%&|<>]")
_NON_NEWLINE = byte_classes(rb"[^\n]")
_METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,
    n_repeat_words BIGINT, quality_score DOUBLE, shunned_score DOUBLE
"""


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    word_bucket_bits: int = WORD_BUCKET_BITS,
    max_labels: int = MAX_LABELS,
) -> QualityModel:
    """Fit a quality model to the documents marked trusted in ``labels`` (``doc_id``, ``trusted``).

    An optional boolean ``toxic`` column flags unwanted content regardless of writing quality. Toxic
    texts are never trusted, and are used to identify the words that trusted texts avoid.

    The background multinomial is estimated from all of ``docs``. Duplicates of a text share the
    weight of a single row, so a good text is not penalized for being frequent. At most
    ``max_labels`` labelled ids are sampled by hash to bound the broadcast size. Null labels are
    ignored. An id with multiple labels is trusted if all are trusted, and toxic if any is toxic.

    A third of the labelled texts is held out from training. Each threshold is chosen to best
    separate trusted from untrusted (or toxic) texts, among the holdout texts that pass the default
    base rules. If either class is missing, that threshold rejects nothing.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    dup_counts = (
        docs.groupBy("text_hash").agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    docs = docs.join(F.broadcast(_sample_labels(labels, max_labels)), "doc_id", "left")
    trusted, toxic = F.col("trusted"), F.col("toxic")
    is_train = F.pmod("text_hash", F.lit(_HOLDOUT_MODULUS)) != 0
    row_weight = F.floor(FULL_WEIGHT / F.coalesce("copies", F.lit(1)))
    docs = join_lookup(docs, dup_counts, ["text_hash"], "left").select(
        "text",
        trusted,
        toxic,
        (trusted & is_train).eqNullSafe(True).alias("in_target"),
        (toxic & is_train).eqNullSafe(True).alias("witness"),
        F.greatest(row_weight, F.lit(1)).alias("weight"),
    )
    model = estimate_log_ratios(docs, 1 << bucket_bits, 1 << word_bucket_bits)

    scored = assess_quality(
        docs.filter("(trusted IS NOT NULL OR toxic) AND NOT in_target"), model
    )
    scored = scored.filter("NOT base_failed").select(
        trusted, toxic, "witness", "weight", "quality_score", "shunned_score"
    )
    scored = truncate_lineage(scored)
    holdout_toxic = toxic & ~F.col("witness")
    return replace(
        model,
        threshold=select_threshold(
            scored, "quality_score", trusted, ~trusted, _FALSE_REJECTION_COST_VS_JUNK
        ),
        shunned_threshold=select_threshold(
            scored,
            "shunned_score",
            trusted,
            holdout_toxic,
            _FALSE_REJECTION_COST_VS_TOXIC,
        ),
    )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = MIN_WORDS,
    max_repeat_percent: float = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Compute quality metrics and filter flags, splitting words on ASCII whitespace. Adds:

    * ``n_words``, ``word_chars`` (code points) and ``n_symbols`` (any of ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line of the same text;
    * ``n_repeat_words``: words covered by trigrams that occur more than once in the text;
    * ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` of them repeated;
    * ``quality_score`` and ``shunned_score``: the mean log-ratio of n-grams and of toxic words;
    * ``kept``: not ``base_failed``, and both scores are at or above the model's thresholds.

    Null or empty text gets 0 for every metric and therefore fails.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: Texts) -> dict:
        words = texts.words(NOT_SPACE)
        return {
            "n_words": words.counts,
            "word_chars": segment_sums(texts.classify(_WORD_CHARACTER), texts.offsets),
            "n_symbols": segment_sums(texts.classify(_SYMBOL), texts.offsets),
            "n_dup_lines": _count_duplicate_lines(texts, words),
            "n_repeat_words": _count_repeated_words(words),
            **broadcast_model.value.score(texts),
        }

    docs = expand_struct(
        docs, make_text_udf(docs.sparkSession, compute_metrics, _METRICS_SCHEMA)("text")
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    meets_thresholds = F.col("quality_score") >= float(model.threshold)
    meets_thresholds &= F.col("shunned_score") >= float(model.shunned_threshold)
    return docs.withColumns({"base_failed": failed, "kept": ~failed & meets_thresholds})


def filter_quality(docs: DataFrame, model: QualityModel, **rules) -> DataFrame:
    """Return the input rows that pass :func:`assess_quality`, unchanged."""
    assessed = assess_quality(
        docs.select("text", F.struct("*").alias("row")), model, **rules
    )
    return assessed.filter("kept").select("row.*")


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    toxic = (
        F.col("toxic").eqNullSafe(True) if "toxic" in labels.columns else F.lit(False)
    )
    labels = labels.select("doc_id", "trusted", toxic.alias("toxic"))
    labels = labels.filter("doc_id IS NOT NULL AND (trusted IS NOT NULL OR toxic)")
    trusted = F.bool_and("trusted")
    toxic = F.bool_or("toxic")
    labels = labels.groupBy("doc_id").agg(
        F.when(~(trusted & toxic), trusted).alias("trusted"), toxic.alias("toxic")
    )
    return truncate_lineage(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )


def _count_duplicate_lines(texts: Texts, words: WordSpans) -> np.ndarray:
    lines = texts.words(_NON_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_idx = parent_indices(lines.counts)[has_words]
    keys = lines.hashes[has_words] + mix64(text_idx)
    order = np.argsort(keys)
    return np.bincount(
        text_idx[order[~run_start_mask(keys[order])]], minlength=len(texts)
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    text_idx = parent_indices(words.counts)
    hashes = words.hashes
    keys = (
        mix64(mix64(hashes[:-2] + text_idx[:-2].astype(np.uint64)) + hashes[1:-1])
        + hashes[2:]
    )
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    starts = starts[np.argsort(keys[starts])]
    dup_idx = np.flatnonzero(~run_start_mask(keys[starts]))
    dup_starts = starts[np.concatenate([dup_idx - 1, dup_idx])]
    return segment_sums(
        coverage_mask(len(words), dup_starts, dup_starts + 3), words.offsets
    )
