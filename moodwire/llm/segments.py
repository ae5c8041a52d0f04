"""Split texts into segments so that identical byte windows can be routed to the same task.

A window's *anchor* is its minimizer (Roberts et al., 2004): the minimum hash over its substrings of
half the window length. Identical windows have the same anchor, and adjacent windows usually do.
A *segment* is a run of consecutive windows with the same anchor.
"""

from dataclasses import dataclass

import numpy as np

from moodwire.llm.arrays import (
    hash_spans,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    sliding_uint64_view,
)
from moodwire.llm.texts import Texts, slice_by_size

MAX_WINDOWS = 64

_WINDOWS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class Segments:
    """Runs of ``counts`` windows at byte offsets ``starts``, with doc ranks and routing keys."""

    starts: np.ndarray
    counts: np.ndarray
    doc_ranks: np.ndarray
    keys: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Segments":
        return Segments(*(values[index] for values in vars(self).values()))

    def __add__(self, other: "Segments") -> "Segments":
        pairs = zip(vars(self).values(), vars(other).values(), strict=True)
        return Segments(*map(np.concatenate, pairs))

    def in_runs_of(self, max_windows: int) -> "Segments":
        """Split segments so that each contains at most ``max_windows`` windows."""
        n_chunks = -(-self.counts // max_windows)
        parents = self[parent_indices(n_chunks)]
        offsets = max_windows * concat_ranges(0, n_chunks)
        counts = np.minimum(parents.counts - offsets, max_windows)
        return Segments(
            parents.starts + offsets, counts, parents.doc_ranks, parents.keys
        )

    def contents(self, data: bytes, length: int) -> np.ndarray:
        """Hash the bytes covered by each segment, given windows of ``length`` bytes."""
        sizes = self.counts + length - 1
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk in slice_by_size(sizes):
            hashes[chunk] = hash_spans(
                data, self.starts[chunk], self.starts[chunk] + sizes[chunk]
            )
        return hashes


def build_anchored_segments(
    texts: Texts, doc_ranks: np.ndarray, length: int
) -> Segments:
    """Group all ``length``-byte windows within each text into segments keyed by anchor."""
    changes, anchors = _anchor_changes(texts.data, length)
    start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    boundaries = np.sort(np.concatenate([changes, texts.offsets, start_limits]))
    boundaries = boundaries[run_start_mask(boundaries)]
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = starts < start_limits[text_idx]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    text_idx = text_idx[in_bounds]
    keys = mix64(anchors[np.searchsorted(changes, starts, "right") - 1])
    return Segments(starts, counts, doc_ranks[text_idx], keys).in_runs_of(MAX_WINDOWS)


def find_first_occurrences(
    content_hashes: np.ndarray, doc_ranks: np.ndarray
) -> np.ndarray:
    """Map each segment to the index of the first identical segment in the earliest document."""
    order = np.lexsort((doc_ranks, content_hashes))
    is_first = run_start_mask(content_hashes[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_first][np.cumsum(is_first) - 1]
    return first_idx


def _anchor_changes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor at each."""
    uint64_view = sliding_uint64_view(data)
    anchor_bytes = 8 * max(length // 16, 1)
    n_candidates = length - anchor_bytes + 1
    n_windows = len(data) - length + 1
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, n_windows, _WINDOWS_PER_STEP):
        count = min(_WINDOWS_PER_STEP, n_windows - start) + n_candidates - 1
        block_hashes = mix64(uint64_view[start : start + count + anchor_bytes - 8])
        hashes = block_hashes[:count].copy()
        for offset in range(8, anchor_bytes, 8):
            hashes *= np.uint64(0x2545F4914F6CDD1D)
            hashes += block_hashes[offset : offset + count]
        minimizers = _sliding_minimum(hashes, n_candidates)
        changes = np.flatnonzero(run_start_mask(minimizers))
        positions.append(start + changes)
        anchors.append(minimizers[changes])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    changed = run_start_mask(anchors)
    return positions[changed], anchors[changed]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
