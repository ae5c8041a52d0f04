"""Pack documents into full training windows with a controlled source mixture.

Each source is a queue of documents in seeded random order, and a deficit round-robin schedule
fills the windows from the queues. A first pass counts the tokens in each hash range of each source.
The resulting offsets let every range be tokenized and split independently, so a source of any size
is distributed across all tasks and the text is shuffled only once.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.arrays import parent_indices, concat_ranges, run_offsets, segment_sums
from moodwire.llm.frames import Batches, map_batches, make_text_udf
from moodwire.llm.round_robin import RoundRobinSchedule
from moodwire.llm.texts import Texts, to_binary_array, byte_sizes, slice_by_size
from moodwire.llm.tokenization import BroadcastTokenizer
from moodwire.operators.ordered import total, with_preceding_aggregates
from moodwire.workspace import truncate_lineage

WINDOW_TOKENS = 1024
MAX_QUEUES = 64

_SOURCE_BLOCKS = 4096
_HEADER_COLUMNS = ["tokens_before", "source_start", "source_end"]
_PIECES_SCHEMA = """
    doc_id BIGINT, source STRING, start BIGINT, length BIGINT, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT, ids BINARY
"""


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    weights: Mapping[str, float] | None = None,
    window: int = WINDOW_TOKENS,
    end_id: int = 0,
    windows_per_round: int = 1,
    max_queues: int = MAX_QUEUES,
    seed: int = 0,
) -> DataFrame:
    """Split documents (``doc_id``, ``text``, ``source``) into pieces that fill windows exactly.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields
    only ``end_id``. Every token of every row, including duplicate rows and rows with a null id,
    belongs to exactly one piece, and only the last window can be partially filled. Each piece has
    ``doc_id``, ``source``, ``start`` (within the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the window) and ``ids`` (little-endian 32-bit integers).
    Other input columns are ignored, and the result does not depend on partitioning.

    Each window mixes sources in proportion to ``weights`` until one is exhausted. Unlisted sources
    and the null source are packed after the listed ones, in proportion to their token counts. By
    default, all sources are weighted by token count, so every window matches the corpus mixture.
    Sources beyond the ``max_queues`` largest share one extra queue, whose turns are allocated by
    token count, so each keeps its share regardless of the number of sources. A larger
    ``windows_per_round`` enforces the mixture across that many windows at a time, which produces
    longer pieces.
    """
    if min(window, windows_per_round) < 1 or any(
        w <= 0 for w in (weights or {}).values()
    ):
        raise ValueError("window sizes and weights must be positive")
    spark = docs.sparkSession
    range_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.col("source").cast("string")
    )
    docs = docs.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text"))
    docs = docs.withColumn("range", F.shiftright("place", 64 - range_bits))

    token_counts = truncate_lineage(_count_tokens_by_range(docs, tokenizer))
    sources = sorted(weights) if weights else _largest_sources(token_counts, max_queues)
    block = F.pmod(F.xxhash64("source"), F.lit(_SOURCE_BLOCKS))
    routing_cols = {"queue": _queue_number(sources), "block": block}
    token_counts = token_counts.withColumns(routing_cols)
    tokens_by_queue = dict(token_counts.groupBy("queue").sum("tokens").collect())
    totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    queue_weights = [0, *(weights[source] for source in sources)] if weights else totals
    schedule = RoundRobinSchedule(totals, queue_weights, window * windows_per_round)

    queued = docs.withColumns(routing_cols).unionByName(
        _build_range_headers(token_counts), allowMissingColumns=True
    )
    queued = queued.repartition("queue", "range").sortWithinPartitions(
        "queue", "block", "source", "range", F.asc_nulls_first("place"), "doc_id"
    )
    split_fn = partial(
        _split_documents,
        tokenizer=tokenizer,
        schedule=schedule,
        window=window,
        end_id=end_id,
    )
    queued = queued.drop("block", "range", "place")
    return map_batches(queued, partial(_split_ranges, cut=split_fn), _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Build one row per window: ``sequence_id``, ``n_tokens``, ``piece_offsets``, padded ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def _count_tokens_by_range(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    def count_tokens(texts: Texts) -> dict:
        pretokens = tokenizer.encoder().pretokens(texts)
        lengths = tokenizer.encoder().lengths(
            texts, pretokens, np.arange(len(pretokens))
        )
        return {"tokens": segment_sums(lengths, pretokens.offsets) + 1}

    n_tokens = make_text_udf(docs.sparkSession, count_tokens, "tokens BIGINT")("text")[
        "tokens"
    ]
    token_counts = docs.select("source", "range", n_tokens.alias("tokens"))
    return token_counts.groupBy("source", "range").agg(F.sum("tokens").alias("tokens"))


def _largest_sources(token_counts: DataFrame, limit: int) -> list[str]:
    sizes = token_counts.dropna().groupBy("source").agg(F.sum("tokens").alias("tokens"))
    return [
        row["source"] for row in sizes.orderBy(F.desc("tokens"), "source").take(limit)
    ]


def _queue_number(sources: list[str]) -> Column:
    """Return the 1-based index of the row's source, or 0 (the shared queue) if it is unlisted."""
    return F.zeroifnull(
        F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    )


def _build_range_headers(token_counts: DataFrame) -> DataFrame:
    """Build a header row per source range with its queue offset and the source's full span."""
    range_offsets = with_preceding_aggregates(
        token_counts,
        ["queue"],
        "block",
        ["source", "range"],
        tokens_before=total("tokens"),
    )
    by_source = Window.partitionBy("queue", "block", "source")
    offset = F.col("tokens_before")
    start = F.min(offset).over(by_source)
    end = F.max(offset + F.col("tokens")).over(by_source)
    return range_offsets.withColumns({"source_start": start, "source_end": end}).drop(
        "tokens"
    )


def _split_ranges(batches: Batches, cut) -> Iterator[dict]:
    """Split sorted ranges into pieces, reading each queue offset from the leading header row."""
    current_header = np.zeros(len(_HEADER_COLUMNS), np.int64)
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["queue"].to_numpy()).tolist()):
            queue = batch[start:end]
            for rows in (
                queue[chunk] for chunk in slice_by_size(byte_sizes(queue["text"]))
            ):
                is_doc = rows["tokens_before"].is_null().to_numpy(zero_copy_only=False)
                new_headers = np.column_stack(
                    [rows[name].drop_null().to_numpy() for name in _HEADER_COLUMNS]
                )
                headers = np.vstack([current_header, new_headers])
                if is_doc.any():
                    header_idx = np.cumsum(~is_doc)[is_doc]
                    groups = run_offsets(header_idx)
                    pieces, end_offset = cut(
                        rows.filter(is_doc), groups, headers[np.unique(header_idx)]
                    )
                    headers[header_idx[-1], 0] = end_offset
                    yield pieces
                current_header = headers[-1]


def _split_documents(
    docs: pa.RecordBatch,
    groups: np.ndarray,
    headers: np.ndarray,
    tokenizer: BroadcastTokenizer,
    schedule: RoundRobinSchedule,
    window: int,
    end_id: int,
) -> tuple[dict, int]:
    """Split documents from one queue and return the pieces and the final queue offset.

    ``groups`` holds the group boundaries. Each group's documents are contiguous in the queue,
    starting at the offset in the group's header.
    """
    ids, offsets = tokenizer.encoder().encode(Texts.of(docs["text"]))
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))

    group_starts, *span = headers.T
    group_ends = group_starts + np.diff(offsets[groups])
    turn_starts, targets = schedule.turns(
        docs["queue"][0].as_py(), group_starts, group_ends, tuple(span)
    )
    turn_starts -= (group_starts - offsets[groups[:-1]])[
        np.searchsorted(group_starts, turn_starts, "right") - 1
    ]
    n_splits = (
        targets + np.diff(turn_starts, append=len(ids)) - 1
    ) // window - targets // window
    window_starts = (
        window * concat_ranges(targets // window + 1, n_splits)
        + (turn_starts - targets)[parent_indices(n_splits)]
    )

    boundaries = np.unique(np.concatenate([offsets, turn_starts, window_starts]))
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    turn_idx = np.searchsorted(turn_starts, starts, "right") - 1
    sequence_id, offset = np.divmod(
        targets[turn_idx] + starts - turn_starts[turn_idx], window
    )
    pieces = {
        "doc_id": docs["doc_id"].take(doc_idx),
        "source": docs["source"].take(doc_idx),
        "start": starts - offsets[doc_idx],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(offsets)[doc_idx],
        "sequence_id": sequence_id,
        "offset": offset,
        "ids": to_binary_array(ids.astype("<u4"), 4 * boundaries),
    }
    return pieces, int(group_ends[-1])
