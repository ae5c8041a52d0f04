"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import hashlib
from dataclasses import dataclass
from math import sqrt

import numpy as np

from moodwire.llm.arrays import (
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from moodwire.llm.texts import NOT_SPACE, Texts

SIGNATURE_SCHEMA = (
    "n_shingles BIGINT, set_digest BINARY, bands ARRAY<BIGINT>, sketch BINARY"
)

_SAFETY_SIGMAS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``percent``. A pair with similarity ``s`` shares no band with probability
    ``(1 - s**band_rows)**bands``, which by default is 5e-7 at the threshold. A lower ``percent``
    needs fewer rows per band or more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6
    sketch_words: int = 16

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError("all settings must be positive, and percent at most 100")

    @property
    def samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.bands * self.band_rows

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = texts.lowered().words(NOT_SPACE)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        text_ends = np.repeat(words.offsets[1:], counts)
        hashes = words.hashes[starts]
        for offset in range(1, self.shingle_words):
            next_hashes = words.hashes.take(starts + offset, mode="clip")
            hashes = mix64(hashes) + next_hashes * (starts + offset < text_ends)
        sorted_shingles = map(
            np.sort, np.split(mix64(hashes), sizes_to_offsets(counts)[1:-1])
        )
        return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]

    def sign(self, texts: Texts) -> dict:
        """Compute the :data:`SIGNATURE_SCHEMA` columns. An empty shingle set has a null digest."""
        sets = self.shingle_sets(texts)
        samples = self._min_hashes(sets)
        bands = samples.reshape(len(sets), self.bands, self.band_rows).sum(axis=2)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_digest": [
                hashlib.sha256(s).digest()[:16] if len(s) else None for s in sets
            ],
            "bands": list(bands.view(np.int64)),
            "sketch": [sketch.tobytes() for sketch in self._odd_sketches(samples)],
        }

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of sketches from their Hamming distance.

        Equal samples cancel out, so more similar pairs have fewer collisions and better estimates.
        """
        n_bits = 64 * self.sketch_words
        hamming_distance = np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)
        parity_bias = np.maximum(1 - 2 * hamming_distance / n_bits, 1 / n_bits)
        return np.maximum(1 + n_bits / (4 * self.samples) * np.log(parity_bias), 0)

    @property
    def least_estimate(self) -> float:
        """The minimum estimate for a candidate: the threshold minus a margin of standard errors."""
        threshold = self.percent / 100
        n_bits = 64 * self.sketch_words
        load = 8 * self.samples * (1 - threshold) / n_bits
        sampling_variance = threshold * (1 - threshold) / self.samples
        collision_variance = n_bits * (np.expm1(load) - load) / (4 * self.samples) ** 2
        return threshold - _SAFETY_SIGMAS * sqrt(sampling_variance + collision_variance)

    def _min_hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a hash of (permutation index, minimum value) for each set and permutation."""
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permutation_ids = np.arange(self.samples)
        permuted = np.empty_like(shingles)
        minima = np.empty((self.samples, len(starts)), np.uint32)
        for i, multiplier in enumerate(mix64(permutation_ids).astype(np.uint32) | 1):
            np.multiply(shingles, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima[i])
        samples = np.zeros((len(sets), self.samples), np.uint64)
        samples[sizes > 0] = mix64(permutation_ids << 32 | minima.T)
        return samples

    def _odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Build odd sketches, where each bit is the parity of the samples that hash to it."""
        sketches = np.zeros((len(samples), self.sketch_words), np.uint64)
        word_idx = ((samples >> 6) % np.uint64(self.sketch_words)).astype(np.int64)
        word_idx += self.sketch_words * np.arange(len(samples))[:, None]
        np.bitwise_xor.at(
            sketches.reshape(-1), word_idx.ravel(), (1 << (samples & 63)).ravel()
        )
        return sketches


class SetOverlaps:
    """Exact intersections between sets in the same group, using bitmaps of shared shingles."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray):
        self._sizes = np.array([len(shingles) for shingles in sets])
        set_ids, shingles = parent_indices(self._sizes), np.concatenate(sets)
        order = np.lexsort((shingles, groups[set_ids]))
        set_ids, shingles = set_ids[order], shingles[order]
        is_run_start = run_start_mask(shingles) | run_start_mask(groups[set_ids])
        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        set_ids = set_ids[is_shared]
        is_run_start = is_run_start[is_shared]

        bits_per_group = np.bincount(
            groups[set_ids[is_run_start]], minlength=groups[-1] + 1
        )
        bit_idx = (
            np.cumsum(is_run_start)
            - 1
            - sizes_to_offsets(bits_per_group)[groups[set_ids]]
        )
        self._widths = bits_per_group[groups] // 64 + 1
        self._starts = sizes_to_offsets(self._widths)
        self._bitmaps = np.zeros(self._starts[-1], np.uint64)
        bit_masks = 1 << (bit_idx % 64).astype(np.uint64)
        np.add.at(self._bitmaps, self._starts[set_ids] + bit_idx // 64, bit_masks)

    def reach(self, percent: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of sets has a Jaccard similarity of at least ``percent``."""
        widths = self._widths[left]
        left_bits, right_bits = (
            self._bitmaps[concat_ranges(self._starts[side], widths)]
            for side in (left, right)
        )
        n_common = np.add.reduceat(
            np.bitwise_count(left_bits & right_bits),
            sizes_to_offsets(widths)[:-1],
            dtype="i8",
        )
        return 100 * n_common >= percent * (
            self._sizes[left] + self._sizes[right] - n_common
        )
