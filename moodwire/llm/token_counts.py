"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table with the token counts of the most frequent pre-tokens.
Misses are encoded through each worker's local cache. Documents and their pre-tokens are never
shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodwire.llm.arrays import HashTable, sizes_to_offsets, concat_ranges, segment_sums
from moodwire.llm.frames import Batches, make_text_udf, tree_aggregate, expand_struct
from moodwire.llm.texts import (
    Texts,
    WordSpans,
    to_binary_array,
    byte_sizes,
    slice_by_size,
)
from moodwire.llm.tokenization import BroadcastTokenizer

TABLE_ENTRIES = 1 << 16
MAX_ENTRY_BYTES = 64

_PRETOKEN_COUNT_SCHEMA = pa.schema({"pretoken": pa.binary(), "count": pa.int64()})
_COUNT_BUFFER_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    lookup_table: HashTable | None = None,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the number of tokens in the full text.

    No special tokens are added; any that appear literally in a text get the library's default
    handling. Null or empty texts have zero tokens. ``lookup_table`` must come from
    :func:`build_token_count_table` with the same tokenizer. It only affects speed, so it can be
    reused across corpora; by default it is built from ``docs``.
    """
    spark = docs.sparkSession
    broadcast_table = spark.sparkContext.broadcast(
        lookup_table or build_token_count_table(docs, tokenizer)
    )

    def count_batch_tokens(texts: Texts) -> dict:
        encoder = tokenizer.encoder()
        pretokens = encoder.pretokens(texts)
        lengths = broadcast_table.value.get(pretokens.hashes)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = encoder.lengths(texts, pretokens, misses)
        return {
            "n_bytes": texts.sizes,
            "n_tokens": segment_sums(lengths, pretokens.offsets),
        }

    return expand_struct(
        docs,
        make_text_udf(spark, count_batch_tokens, "n_bytes BIGINT, n_tokens BIGINT")(
            "text"
        ),
    )


def build_token_count_table(
    docs: DataFrame, tokenizer: BroadcastTokenizer, entries: int = TABLE_ENTRIES
) -> HashTable:
    """Build a token count lookup for the approximate top ``entries`` pre-tokens (24 bytes each).

    Pre-tokens longer than :data:`MAX_ENTRY_BYTES` are left to the worker caches, which bounds the
    memory used by a task's counts even when a whole text is a single pre-token.
    """
    merge_counts = partial(_merge_top_counts, entries=entries)

    def iter_partial_counts(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            for chunk in slice_by_size(byte_sizes(batch["text"])):
                texts = Texts.of(batch["text"][chunk])
                yield _count_pretokens(texts, tokenizer.encoder().pretokens(texts))

    top_counts = tree_aggregate(
        docs.select("text"),
        lambda batches: merge_counts(iter_partial_counts(batches)),
        merge_counts,
    )
    texts = Texts.of(top_counts["pretoken"])
    pretokens = texts.spans(texts.offsets[:-1], texts.offsets[1:])
    lengths = tokenizer.encoder().lengths(texts, pretokens, np.arange(len(pretokens)))
    return HashTable.of(pretokens.hashes, lengths)


def _count_pretokens(texts: Texts, pretokens: WordSpans) -> pa.Table:
    """Count the occurrences of each distinct pre-token that is short enough for the table."""
    sizes = pretokens.ends - pretokens.starts
    eligible_indices = np.flatnonzero(sizes <= MAX_ENTRY_BYTES)
    codes = (
        pa.array(pretokens.hashes[eligible_indices])
        .dictionary_encode()
        .indices.to_numpy()
    )
    counts = np.bincount(codes)
    distinct_indices = np.empty_like(counts)
    distinct_indices[codes] = eligible_indices
    data = np.frombuffer(texts.data, np.uint8)[
        concat_ranges(pretokens.starts[distinct_indices], sizes[distinct_indices])
    ]
    return pa.table(
        [to_binary_array(data, sizes_to_offsets(sizes[distinct_indices])), counts],
        schema=_PRETOKEN_COUNT_SCHEMA,
    )


def _merge_top_counts(tallies: Iterable[pa.Table], entries: int) -> pa.Table:
    """Merge partial counts in bounded memory, periodically pruning to the top ``entries``."""

    def aggregate_top_k(table: pa.Table) -> pa.Table:
        sums = table.group_by("pretoken", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return sums.rename_columns(_PRETOKEN_COUNT_SCHEMA.names).sort_by(
            [("count", "descending")]
        )[:entries]

    buffer = _PRETOKEN_COUNT_SCHEMA.empty_table()
    for partial_counts in tallies:
        buffer = pa.concat_tables([buffer, partial_counts])
        if len(buffer) > _COUNT_BUFFER_FACTOR * entries:
            buffer = aggregate_top_k(buffer)
    return aggregate_top_k(buffer)
