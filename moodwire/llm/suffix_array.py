"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only a sample of the suffixes is ranked up front: those that start at a position in the cover,
modulo its period. For any two suffixes, some shift smaller than the period moves both to sampled
positions, so no comparison reads more than one period of text, however repetitive it is. The
suffix array is then produced one bucket at a time and never fully materialized.
"""

from collections.abc import Callable, Iterator

import numpy as np

from moodwire.llm.arrays import run_start_mask, sliding_uint64_view

# A perfect difference set: every nonzero residue is the difference of exactly one pair.
PERIOD = 21
DIFFERENCE_COVER = np.array([0, 1, 4, 14, 16])

BUCKET_SUFFIXES = 1 << 15
PREFIX_BYTES = 7


class SuffixSorter:
    """Sorts suffixes of one byte string."""

    def __init__(self, data: bytes):
        self._size = len(data)
        self._wide = sliding_uint64_view(data)
        self._sample_ranks = self._rank_samples()

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator:
        """Yield ``starts`` in suffix order, in buckets of about ``bucket_size``.

        Suffixes that share their first :data:`PREFIX_BYTES` bytes are in the same bucket.
        """
        prefix_keys = self._heads(starts)
        bucket_ids = np.searchsorted(
            np.sort(prefix_keys)[bucket_size::bucket_size], prefix_keys
        )
        del prefix_keys
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            suffixes = starts[bucket_ids == bucket_id]
            sorted_suffixes = np.empty_like(suffixes)
            sorted_suffixes[self._rank(suffixes)] = suffixes
            yield sorted_suffixes

    def same_as_previous(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Mark suffixes whose first ``length`` bytes (at least 8) match the previous suffix's."""
        match_indices = np.arange(1, len(starts))
        for offset in [*range(0, length - 8, 8), length - 8]:
            match_indices = match_indices[
                self._wide[starts[match_indices] + offset]
                == self._wide[starts[match_indices - 1] + offset]
            ]
        is_match = np.zeros(len(starts), bool)
        is_match[match_indices] = True
        return is_match

    def _heads(self, starts: np.ndarray) -> np.ndarray:
        """Encode each suffix's prefix as an integer sort key; shorter suffixes break ties first."""
        starts = np.minimum(starts, self._size)
        prefix_lengths = np.minimum(self._size - starts, PREFIX_BYTES).astype(np.uint64)
        return self._wide[starts].byteswap() >> 8 << 8 | prefix_lengths

    def _rank_by_period(self, starts: np.ndarray) -> np.ndarray:
        """Count, for each suffix, the suffixes that are smaller in their first ``PERIOD`` bytes."""
        ranks = _count_smaller(self._heads(starts))
        for offset in range(PREFIX_BYTES, PERIOD, PREFIX_BYTES):
            _break_ties(
                ranks,
                lambda tied, shift=offset: _count_smaller(
                    self._heads(starts[tied] + shift)
                ),
            )
        return ranks

    def _rank_samples(self) -> np.ndarray:
        """Rank the sample by prefix doubling; shifts of whole periods stay within the sample."""
        samples = (np.arange(0, self._size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        ranks, step = self._rank_by_period(samples[samples < self._size]), len(
            DIFFERENCE_COVER
        )

        def get_shifted_ranks(tied: np.ndarray) -> np.ndarray:
            return np.where(
                tied + step < len(ranks), ranks.take(tied + step, mode="clip") + 1, 0
            )

        while _break_ties(ranks, get_shifted_ranks):
            step *= 2
        return ranks.astype(np.int32)

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        """Rank a bucket's suffixes by their first ``PERIOD`` bytes, breaking ties by sample rank.

        Each suffix has one shift per cover element that moves it to a sampled position. Suffixes
        with different residues share exactly one shift; those with the same residue share all.
        """
        ranks = self._rank_by_period(starts)
        tied = _tied_indices(ranks)
        tied_starts = starts[tied, None]
        group_base = ranks[tied, None] * PERIOD
        shifts = (DIFFERENCE_COVER - tied_starts) % PERIOD
        sample_ranks = self._sample_ranks[
            (tied_starts + shifts) // PERIOD * len(DIFFERENCE_COVER)
            + np.arange(len(DIFFERENCE_COVER))
        ]
        ranks_by_shift = _count_smaller_within(
            (group_base + shifts).ravel(), sample_ranks.ravel()
        )
        ranks_by_residue = _count_smaller_within(
            (group_base + tied_starts % PERIOD).ravel(), sample_ranks[:, 0]
        )
        ranks[tied] += (
            ranks_by_shift.reshape(shifts.shape).sum(axis=1)
            - (len(DIFFERENCE_COVER) - 1) * ranks_by_residue
        )
        return ranks


def _tied_indices(ranks: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(ranks)[ranks] > 1)


def _break_ties(
    ranks: np.ndarray, key_func: Callable[[np.ndarray], np.ndarray]
) -> bool:
    """Break ties in place using a secondary key, and return whether there were any ties."""
    tied = _tied_indices(ranks)
    ranks[tied] += _count_smaller_within(ranks[tied], key_func(tied))
    return len(tied) > 0


def _count_smaller(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    counts = np.empty_like(order)
    counts[order] = _run_starts(keys[order])
    return counts


def _count_smaller_within(groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Count, for each key, the smaller keys in its group. Keys must fit in 32 bits."""
    composite_keys = groups << 32 | keys
    order = np.argsort(composite_keys)
    composite_keys = composite_keys[order]
    counts = np.empty_like(order)
    counts[order] = _run_starts(composite_keys) - _run_starts(composite_keys >> 32)
    return counts


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(values)) * run_start_mask(values))
