"""A Bloom filter (Bloom, 1970) that cheaply rules out texts with no benchmark overlap."""

from collections.abc import Iterator

import numpy as np

from moodwire.llm.arrays import mix64, parent_indices
from moodwire.llm.texts import WordSpans

MAX_FILTER_BYTES = 64 << 20

_NUM_PROBES = 12


class WindowBloomFilter:
    """A filter of benchmark n-grams, using about ``size_bytes``, up to :data:`MAX_FILTER_BYTES`.

    There are no false negatives. False positives are rare with at least three bytes per n-gram,
    and overfilling the filter only raises the false positive rate.
    """

    def __init__(self, window: int, size_bytes: int):
        self._window, self._sizes = window, set()
        self._bits = np.zeros(
            min(1 << size_bytes.bit_length(), MAX_FILTER_BYTES), np.uint8
        )

    def add(self, item_words: WordSpans) -> None:
        """Add every n-gram of the given items; an item shorter than the window is one n-gram."""
        item_indices = parent_indices(item_words.counts)
        sizes = np.minimum(item_words.counts, self._window)[item_indices]
        fits_in_item = (
            np.arange(len(item_words)) + sizes <= item_words.offsets[item_indices + 1]
        )
        self._sizes.update(np.unique(sizes).tolist())
        for size, hashes in self._stretches(item_words):
            keys = hashes[np.flatnonzero(fits_in_item & (sizes == size))]
            for _ in range(_NUM_PROBES):
                keys = mix64(keys)
                np.bitwise_or.at(self._bits, *self._bit_of(keys))

    def passes(self, words: WordSpans) -> np.ndarray:
        """Return a mask of the texts that may contain a benchmark n-gram."""
        is_candidate = np.zeros(len(words.counts), bool)
        for _, keys in self._stretches(words):
            starts = np.arange(len(keys))
            for _ in range(_NUM_PROBES):
                keys = mix64(keys)
                byte_indices, bit_masks = self._bit_of(keys)
                is_set = self._bits[byte_indices] & bit_masks != 0
                keys, starts = keys[is_set], starts[is_set]
            is_candidate[words.text_of(starts)] = True
        return is_candidate

    def _stretches(self, words: WordSpans) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n-gram size in the filter with the n-gram hash at every start position."""
        hashes = words.hashes
        for size in range(1, max(self._sizes, default=0) + 1):
            if size in self._sizes:
                yield size, hashes
            hashes = mix64(hashes[:-1]) + words.hashes[size:]

    def _bit_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_indices = (keys >> 3).view(np.int64) & (len(self._bits) - 1)
        return byte_indices, (1 << (keys & 7)).astype(np.uint8)
