"""Tokenization with a pre-token cache, so the library encodes each distinct word only once."""

import hashlib
import os
from array import array
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from moodwire.llm.arrays import HashTable, sizes_to_offsets, concat_ranges
from moodwire.llm.texts import Texts, WordSpans
from moodwire.llm.vocabularies import (
    JsonVocabulary,
    SentencePieceVocabulary,
    Vocabulary,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_ENTRIES = 1 << 21
VOCABULARIES = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}

_IDS_PER_ENTRY = 6
_WORDS_PER_CALL = 4096

_worker_encoder_cache: dict[bytes, "Encoder"] = {}


class BroadcastTokenizer:
    """A tokenizer file, broadcast so that executors do not need a local copy.

    Accepts a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file. The path defaults to
    :data:`DEFAULT_TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        if file.suffix not in VOCABULARIES:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(VOCABULARIES)}: {file}"
            )
        definition = file.read_bytes()
        self._vocabulary = VOCABULARIES[file.suffix]
        self._digest = hashlib.sha256(definition).digest()
        self._definition = spark.sparkContext.broadcast(definition)

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose cache is reused across tasks."""
        if self._digest not in _worker_encoder_cache:
            # Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _worker_encoder_cache.clear()
            _worker_encoder_cache[self._digest] = Encoder(
                self._vocabulary(self._definition.value)
            )
        return _worker_encoder_cache[self._digest]


class Encoder:
    """Encodes texts to the library's token ids using a bounded cache; adds no special tokens."""

    def __init__(self, vocabulary: Vocabulary, cache_entries: int = CACHE_ENTRIES):
        self._vocabulary = vocabulary
        self._cache_entries = cache_entries
        self._empty_cache(cache_entries)

    def pretokens(self, texts: Texts) -> WordSpans:
        """Split texts at boundaries that no token can cross."""
        return self._vocabulary.pretokens(texts)

    def lengths(
        self, texts: Texts, pretokens: WordSpans, indices: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token at ``indices``."""
        return self._cached(texts, pretokens, indices)[1]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pretokens = self.pretokens(texts)
        starts, lengths = self._cached(texts, pretokens, np.arange(len(pretokens)))
        ids = np.frombuffer(self._ids, np.uint32)[concat_ranges(starts, lengths)]
        return ids, sizes_to_offsets(lengths)[pretokens.offsets]

    def _cached(self, texts: Texts, pretokens: WordSpans, indices: np.ndarray):
        """Encode any cache misses, then return each selected pre-token's cache offset and length."""
        cache_size = max(len(self._offsets), len(self._ids) // _IDS_PER_ENTRY)
        if cache_size + len(indices) > self._cache_entries:
            self._empty_cache(max(self._cache_entries, len(indices)))
        keys = pretokens.hashes[indices]
        entries = self._entries.get(keys)
        misses = np.flatnonzero(entries < 0)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_entries = len(self._offsets) - 1 + np.arange(len(new_keys))
        new_indices = indices[misses[first_indices]]
        self._append(
            texts.data, pretokens.starts[new_indices], pretokens.ends[new_indices]
        )
        self._entries.insert(new_keys, new_entries)
        entries[misses] = new_entries[inverse]
        offsets = np.frombuffer(self._offsets, np.int64)
        return offsets[entries], offsets[entries + 1] - offsets[entries]

    def _append(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        words = [data[start:end].decode(errors="replace") for start, end in spans]
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            for ids in self._vocabulary.encode(
                words[batch_start : batch_start + _WORDS_PER_CALL]
            ):
                self._ids.extend(ids)
                self._offsets.append(len(self._ids))

    def _empty_cache(self, capacity: int) -> None:
        self._entries, self._offsets, self._ids = (
            HashTable(capacity),
            array("q", [0]),
            array("I"),
        )
