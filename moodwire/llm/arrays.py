"""Vectorized NumPy helpers for processing batches of text within a task."""

import numpy as np

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(sizes) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts, sizes) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def nonzero_runs(
    labels: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and ends of maximal runs of equal nonzero labels, split at ``boundaries``."""
    is_boundary = np.ones(len(labels) + 1, bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    is_boundary[boundaries] = True
    is_nonzero = labels != 0
    return (
        np.flatnonzero(is_nonzero & is_boundary[:-1]),
        np.flatnonzero(is_nonzero & is_boundary[1:]) + 1,
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any range. Ranges may overlap."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth, dtype=np.int32, out=depth)[:-1] > 0


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    return np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, deterministic across processes."""
    windows = sliding_uint64_view(data)
    sizes = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    hashes += sizes.astype(np.uint64) * _GOLDEN_GAMMA
    long_spans = np.flatnonzero(sizes > 8)
    chunk_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    tail_chunks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    tail_chunks = mix64(tail_chunks + offsets.astype(np.uint64) * _GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(
        tail_chunks, sizes_to_offsets(chunk_counts)[:-1]
    )
    return hashes


class HashTable:
    """A vectorized open-addressing map from 64-bit hashes to non-negative integers."""

    def __init__(self, capacity: int):
        num_slots = 2 << max(capacity - 1, 1).bit_length()
        self._keys = np.zeros(num_slots, np.uint64)
        self._values = np.full(num_slots, -1, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray | None = None) -> "HashTable":
        """Build a table mapping distinct ``keys`` to ``values``, or to their indices by default."""
        table = cls(len(keys))
        table.insert(keys, np.arange(len(keys)) if values is None else values)
        return table

    def insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. Keys must be distinct, not already present, and fit within capacity."""
        slots = self._home(keys)
        while len(keys):
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if it is missing."""
        slots = self._home(keys)
        values = self._values[slots]
        pending = np.flatnonzero((values >= 0) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            values[pending] = slot_values = self._values[slots]
            is_collision = (slot_values >= 0) & (self._keys[slots] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._keys) - 1)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
