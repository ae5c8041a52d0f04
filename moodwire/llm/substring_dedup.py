"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

The suffixes of a whole corpus are too large to sort on one machine, so they are partitioned by
anchor (see :mod:`moodwire.llm.segments`) and each partition is sorted independently:

1. Documents are saved in blocks of a few megabytes.
2. Anchors are counted globally. Windows with a unique anchor cannot repeat and are not shuffled.
3. Each block deduplicates its remaining segments and shuffles them by anchor. A hot anchor would
   skew its partition, so its windows are shuffled individually by content hash.
4. Each partition is suffix-sorted blockwise with a difference cover. Equal windows are then
   adjacent, and occurrences outside the earliest document are reported back to their blocks.

Shuffle rows hold packed arrays, with one row per (partition, block) pair rather than per anchor.
The ``share`` column holds the partition id.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import (
    coverage_mask,
    nonzero_runs,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from moodwire.llm.frames import (
    MAX_RANK,
    Batches,
    map_batches,
    map_groups,
    pack,
    save,
    unpack,
)
from moodwire.llm.segments import (
    Segments,
    build_anchored_segments,
    find_first_occurrences,
)
from moodwire.llm.suffix_array import SuffixSorter
from moodwire.llm.texts import (
    Texts,
    to_binary_array,
    byte_sizes,
    slice_by_size,
    to_struct_list_array,
)

MIN_BYTES = 50
BLOCK_BYTES = 4 << 20
HOT_ANCHOR_THRESHOLD = 4096

_UNIQUE, _SHARED, _HOT = 0, 1, 2
_BLOCKS_PER_COUNT_PARTITION = 2
_SORT_PARTITIONS_PER_BLOCK = 2

_CODEC = pa.Codec("zstd")
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("count", "<u2")])
_SEGMENT_DTYPE = np.dtype([("doc_rank", "<i8"), ("start", "<u4"), ("count", "u1")])
_RUN_DTYPE = np.dtype([("start", "<u4"), ("count", "u1")])

_ADDED_COLUMNS_SCHEMA = """
    n_bytes BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>,
    kept_bytes BINARY
"""


@dataclass(frozen=True)
class _Settings:
    length: int
    hot_anchor: int
    census_shares: int
    sort_shares: int


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Matching uses the original UTF-8 bytes, before any removal. Repeats within a document, or
    between rows with the same id, are kept. Adds ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal zero-based byte ranges), ``kept_bytes``, and ``kept_text``, in which a partially
    removed character becomes U+FFFD. A null text gives empty ``kept_bytes`` and null ``kept_text``.

    A task needs about 50 times ``block_bytes`` of memory. An anchor is treated as a hot key when
    it has more than ``hot_anchor`` segments. Neither setting affects the result.
    """
    if min_bytes < 8 or not 0 < hot_anchor < np.iinfo(_ANCHOR_COUNT_DTYPE["count"]).max:
        raise ValueError("min_bytes must be 8 or more, and hot_anchor from 1 to 65,534")
    docs = docs.drop("n_bytes", "n_removed", "removed_spans", "kept_bytes", "kept_text")
    docs = docs.select(F.struct("*").alias("row"))
    blocks = _save_blocks(docs, block_bytes)
    num_full_blocks = (blocks.agg(F.sum("n_bytes")).head()[0] or 1) / block_bytes
    settings = _Settings(
        min_bytes,
        hot_anchor,
        census_shares=ceil(num_full_blocks / _BLOCKS_PER_COUNT_PARTITION),
        sort_shares=ceil(num_full_blocks * _SORT_PARTITIONS_PER_BLOCK),
    )

    def map_blocks(df: DataFrame, func, ddl: str) -> DataFrame:
        return map_batches(
            df, lambda batches: map(func, _iter_blocks(batches, settings)), ddl
        )

    shuffle_schema = "share BIGINT, block BIGINT, entries BINARY"
    blocks = blocks.drop("n_bytes")
    anchor_counts = map_blocks(blocks, _Block.tallies, shuffle_schema)
    anchor_classes = map_groups(
        anchor_counts,
        "share",
        partial(_classify_anchors, hot=hot_anchor),
        shuffle_schema,
    )
    blocks = blocks.join(
        save(_group_by_block(anchor_classes, "verdicts"), "anchors"), "block", "left"
    )

    segments = map_blocks(
        blocks, _Block.shared_segments, f"{shuffle_schema}, text BINARY"
    )
    repeats = map_groups(
        segments, "share", partial(_find_repeats, length=min_bytes), shuffle_schema
    )
    blocks = blocks.join(_group_by_block(repeats, "repeats"), "block", "left")

    output_schema = f"{docs.schema.toNullable().toDDL()}, {_ADDED_COLUMNS_SCHEMA}"
    deduped = map_blocks(blocks, _Block.without_repeats, output_schema)
    kept_text = F.when(
        F.isnotnull("row.text"), F.make_valid_utf8(deduped["kept_bytes"].cast("string"))
    )
    return deduped.select("row.*", *deduped.columns[1:], kept_text.alias("kept_text"))


def _save_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def pack_blocks(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            sizes = byte_sizes(batch["row"].field("text"))
            for chunk in slice_by_size(sizes, block_bytes):
                yield {"n_bytes": [sizes[chunk].sum()], "docs": [pack(batch[chunk])]}

    blocks = map_batches(docs, pack_blocks, "n_bytes BIGINT, docs BINARY")
    return save(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")


def _group_by_block(shuffle_rows: DataFrame, output_col: str) -> DataFrame:
    """Collect each block's entries in partition order; a block has fewer entries than bytes."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("share", "entries")))
    return shuffle_rows.groupBy("block").agg(
        sorted_entries["entries"].alias(output_col)
    )


def _iter_blocks(batches: Batches, settings: _Settings) -> Iterator["_Block"]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield _Block(row, settings)


class _Block:
    """A block with the results of earlier stages. Segments are cheaper to recompute than store."""

    def __init__(self, row: pa.StructScalar, settings: _Settings):
        self._row = row
        self._settings = settings
        self._length = settings.length
        self._docs = unpack(row["docs"])["row"].combine_chunks()
        self._texts = Texts.of(self._docs.field("text"))
        ranks = (
            self._docs.field("doc_id").cast(pa.int64()).fill_null(MAX_RANK).to_numpy()
        )
        self._segments = build_anchored_segments(self._texts, ranks, self._length)
        # A partition id plus a 32-bit key within it. Collisions only cause extra sorting.
        self._anchors = self._segments.keys % np.uint64(settings.census_shares << 32)

    def tallies(self) -> dict:
        """Count the block's segments per anchor."""
        anchors, counts = np.unique(self._anchors, return_counts=True)
        counts = np.minimum(counts, self._settings.hot_anchor + 1)
        return _build_shuffle_rows(
            anchors >> 32,
            self._number,
            _to_record_array(_ANCHOR_COUNT_DTYPE, anchors, counts),
        )

    def shared_segments(self) -> dict:
        """Return shuffle rows for the distinct segments that may repeat, including their bytes."""
        candidates, _ = self._selection
        partition_ids = candidates.keys % np.uint64(self._settings.sort_shares)
        order = np.argsort(partition_ids)
        candidates, partition_ids = candidates[order], partition_ids[order]
        sizes = candidates.counts + self._length - 1
        data = np.frombuffer(self._texts.data, np.uint8)
        text = b"".join(
            data[concat_ranges(candidates.starts[chunk], sizes[chunk])]
            for chunk in slice_by_size(sizes)
        )
        entries = _to_record_array(
            _SEGMENT_DTYPE, candidates.doc_ranks, candidates.starts, candidates.counts
        )
        partition_texts = Texts(
            text, sizes_to_offsets(sizes)[run_offsets(partition_ids)]
        )
        # Spark's own codec compresses such short text fragments poorly.
        compressed = [_CODEC.compress(chunk, asbytes=True) for chunk in partition_texts]
        return _build_shuffle_rows(partition_ids, self._number, entries) | {
            "text": compressed
        }

    def without_repeats(self) -> dict:
        """Return the block's documents with their removed spans and remaining bytes."""
        texts, offsets = self._texts, self._texts.offsets
        run_starts, run_ends = nonzero_runs(self._repeated_windows(), offsets)
        is_removed = coverage_mask(
            len(texts.data), run_starts, run_ends + self._length - 1
        )
        starts, ends = nonzero_runs(is_removed, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = offsets[parent_indices(np.diff(span_offsets))]
        removed_before = sizes_to_offsets(ends - starts)[span_offsets]
        kept_bytes = np.frombuffer(texts.data, np.uint8)[~is_removed]
        return {
            "row": self._docs,
            "n_bytes": texts.sizes,
            "n_removed": np.diff(removed_before),
            "removed_spans": to_struct_list_array(
                span_offsets, start=starts - doc_starts, end=ends - doc_starts
            ),
            "kept_bytes": to_binary_array(kept_bytes, offsets - removed_before),
        }

    @property
    def _number(self) -> int:
        return self._row["block"].as_py()

    @cached_property
    def _selection(self) -> tuple[Segments, list[tuple[Segments, Segments]]]:
        """The segments to shuffle, and the (duplicates, originals) from each local dedup pass."""
        duplicate_pairs = []

        def deduplicate(segments: Segments) -> tuple[np.ndarray, np.ndarray]:
            content_hashes = segments.contents(self._texts.data, self._length)
            first_indices = find_first_occurrences(content_hashes, segments.doc_ranks)
            is_duplicate = first_indices != np.arange(len(first_indices))
            duplicate_pairs.append(
                (segments[is_duplicate], segments[first_indices[is_duplicate]])
            )
            return ~is_duplicate, content_hashes

        anchor_indices = np.unique(self._anchors, return_inverse=True)[1]
        anchor_classes = self._received("verdicts", np.uint8)[anchor_indices]
        segments = self._segments[anchor_classes != _UNIQUE]
        is_hot = anchor_classes[anchor_classes != _UNIQUE] == _HOT
        is_first, _ = deduplicate(segments)
        windows = segments[is_first & is_hot].in_runs_of(1)
        is_first_window, content_hashes = deduplicate(windows)
        return (
            segments[is_first & ~is_hot]
            + replace(windows, keys=content_hashes)[is_first_window],
            duplicate_pairs,
        )

    def _repeated_windows(self) -> np.ndarray:
        """Return a mask of the byte offsets whose window also occurs in an earlier document."""
        runs = self._received("repeats", _RUN_DTYPE)
        is_repeated = coverage_mask(
            len(self._texts.data), runs["start"], runs["start"] + runs["count"]
        )
        for all_duplicates, all_originals in reversed(self._selection[1]):
            for chunk in slice_by_size(all_duplicates.counts):
                duplicates = all_duplicates[chunk]
                originals = all_originals[chunk]
                in_later_doc = np.repeat(
                    duplicates.doc_ranks > originals.doc_ranks, duplicates.counts
                )
                original_is_repeated = is_repeated[
                    concat_ranges(originals.starts, originals.counts)
                ]
                is_repeated[concat_ranges(duplicates.starts, duplicates.counts)] = (
                    in_later_doc | original_is_repeated
                )
        return is_repeated

    def _received(self, column: str, dtype) -> np.ndarray:
        return np.frombuffer(b"".join(self._row[column].as_py() or []), dtype)


def _classify_anchors(batches: Batches, hot: int) -> Iterator[dict]:
    """Classify a partition's anchors as unique, shared or hot by total count, in input order."""
    shuffle_rows = pa.Table.from_batches(batches)
    packed = Texts.of(shuffle_rows["entries"])
    anchor_counts = np.frombuffer(packed.data, _ANCHOR_COUNT_DTYPE)
    anchor_indices = np.unique(anchor_counts["anchor"], return_inverse=True)[1]
    totals = np.bincount(anchor_indices, anchor_counts["count"])
    anchor_classes = np.select(
        [totals > hot, totals > 1], [_HOT, _SHARED], _UNIQUE
    ).astype(np.uint8)
    entries = to_binary_array(
        anchor_classes[anchor_indices], packed.offsets // _ANCHOR_COUNT_DTYPE.itemsize
    )
    yield {
        "share": shuffle_rows["share"].to_numpy(),
        "block": shuffle_rows["block"].to_numpy(),
        "entries": entries,
    }


def _find_repeats(batches: Batches, length: int) -> Iterator[dict]:
    """Yield the runs of windows in one partition that also occur in an earlier document."""
    block_ids, entries, text = np.zeros(0, np.int64), np.zeros(0, _SEGMENT_DTYPE), b""

    def get_buffered_segments() -> Segments:
        counts = entries["count"].astype(np.int64)
        return Segments(
            sizes_to_offsets(counts + length - 1)[:-1],
            counts,
            entries["doc_rank"],
            block_ids,
        )

    def build_repeat_rows(
        selection: np.ndarray, window_offsets, counts: np.ndarray
    ) -> dict:
        runs = _to_record_array(
            _RUN_DTYPE, entries["start"][selection] + window_offsets, counts
        )
        order = np.argsort(block_ids[selection], kind="stable")
        return _build_shuffle_rows(0, block_ids[selection][order], runs[order])

    # Emit and drop whole-segment duplicates after each batch so they never accumulate in memory.
    for batch in batches:
        packed = Texts.of(batch["entries"])
        new_entries = np.frombuffer(packed.data, _SEGMENT_DTYPE)
        offsets = packed.offsets // _SEGMENT_DTYPE.itemsize
        sizes = segment_sums(new_entries["count"], offsets) + (length - 1) * np.diff(
            offsets
        )
        block_ids = np.concatenate(
            [block_ids, np.repeat(batch["block"].to_numpy(), np.diff(offsets))]
        )
        entries = np.concatenate([entries, new_entries])
        text += b"".join(map(_CODEC.decompress, batch["text"].to_pylist(), sizes))
        segments = get_buffered_segments()
        ranks = segments.doc_ranks
        is_duplicate = (
            ranks
            > ranks[find_first_occurrences(segments.contents(text, length), ranks)]
        )
        yield build_repeat_rows(is_duplicate, 0, segments.counts[is_duplicate])
        keep_mask = np.repeat(~is_duplicate, segments.counts + length - 1)
        text = np.frombuffer(text, np.uint8)[keep_mask].tobytes()
        block_ids, entries = block_ids[~is_duplicate], entries[~is_duplicate]

    segments = get_buffered_segments()
    run_starts, run_ends = nonzero_runs(
        _mark_duplicate_windows(text, segments, length), segments.starts
    )
    segment_indices = np.searchsorted(segments.starts, run_starts, "right") - 1
    yield build_repeat_rows(
        segment_indices,
        run_starts - segments.starts[segment_indices],
        run_ends - run_starts,
    )


def _mark_duplicate_windows(text: bytes, segments: Segments, length: int) -> np.ndarray:
    """Mark windows that also occur in an earlier document by comparing adjacent sorted suffixes."""
    sorter = SuffixSorter(text)
    is_duplicate = np.zeros(len(text), bool)
    byte_to_segment = parent_indices(segments.counts + length - 1).astype(np.int32)
    for suffixes in sorter.sorted_buckets(
        concat_ranges(segments.starts, segments.counts)
    ):
        ranks = segments.doc_ranks[byte_to_segment[suffixes]]
        is_group_start = ~sorter.same_as_previous(suffixes, length)
        min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_group_start))
        is_duplicate[suffixes] = ranks > min_ranks[np.cumsum(is_group_start) - 1]
    return is_duplicate


def _to_record_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(fields, dtype=dtype)


def _build_shuffle_rows(partition_ids, block_ids, records: np.ndarray) -> dict:
    """Pack records into one row per (partition, block) run. One of the two ids must be constant."""
    partition_ids, block_ids = (
        np.broadcast_to(keys, len(records)).astype("i8")
        for keys in (partition_ids, block_ids)
    )
    offsets = run_offsets(partition_ids + block_ids)
    entries = to_binary_array(records.tobytes(), offsets * records.itemsize)
    return {
        "share": partition_ids[offsets[:-1]],
        "block": block_ids[offsets[:-1]],
        "entries": entries,
    }
