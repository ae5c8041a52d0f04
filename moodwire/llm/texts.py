"""Text batches stored in a contiguous byte buffer, and their word spans."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.arrays import hash_spans, nonzero_runs, sizes_to_offsets, run_offsets

# Small enough that the arrays derived from one slice fit in the CPU caches.
SLICE_BYTES = 1 << 19


def byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching pattern, or 0."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in indexed_patterns
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Both treat non-ASCII characters as word characters. ALPHANUMERIC expects lowercased text.
NOT_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class WordSpans:
    """Word byte ranges and hashes; the words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray | Sequence[str | None]) -> "Texts":
        """Build a batch from string or binary values, treating nulls as empty texts."""
        if not isinstance(texts, pa.Array | pa.ChunkedArray):
            texts = pa.array(texts, pa.string())
        values = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        return cls(b"".join(values), sizes_to_offsets([len(value) for value in values]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets)

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def classify(self, class_table: bytes) -> np.ndarray:
        """Return the class of every byte, using a table from :func:`byte_classes`."""
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def words(self, class_table: bytes) -> WordSpans:
        """Split the texts into maximal runs of one byte class; class 0 bytes are delimiters."""
        return self.spans(*nonzero_runs(self.classify(class_table), self.offsets))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> WordSpans:
        """Build word spans from byte ranges, which must be ascending and non-empty."""
        hashes = hash_spans(self.data, starts, ends)
        return WordSpans(starts, ends, hashes, np.searchsorted(starts, self.offsets))


def byte_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the size of each value in bytes, or 0 for a null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``target_size`` by at most one item."""
    for start, end in pairwise(
        run_offsets(sizes_to_offsets(sizes)[:-1] // target_size)
    ):
        yield slice(int(start), int(end))


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and its offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_list_array(offsets: np.ndarray, **fields) -> pa.Array:
    """Build an Arrow array of struct lists from list offsets and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
