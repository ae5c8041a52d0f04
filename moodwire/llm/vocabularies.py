"""Tokenizer adapters that split text at boundaries no token can cross.

The spans between boundaries are *pre-tokens*: encoding them separately gives the same ids as
encoding the whole text. If a tokenizer's config guarantees no such boundaries, each text is a
single pre-token, which is still exact but does not benefit from caching.
"""

import json
import re
from collections.abc import Iterable
from functools import cached_property
from typing import Protocol

import numpy as np
from tokenizers import Tokenizer

from moodwire.llm.arrays import nonzero_runs, concat_ranges
from moodwire.llm.texts import NOT_SPACE, Texts, WordSpans

_SPACE, _LETTER, _NUMBER, _OTHER = 1, 2, 3, 4

# ``tokenizers`` normalizers that never look across whitespace, and pre-tokenizers that drop it.
_WORDWISE_NORMALIZERS = [
    *({"type": kind} for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZERS = [
    *({"type": kind} for kind in ("Whitespace", "WhitespaceSplit")),
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\u2581"


class Vocabulary(Protocol):
    """A tokenizer that adds no special tokens, and neither truncates nor pads."""

    def pretokens(self, texts: Texts) -> WordSpans:
        """Split texts into spans that can be encoded independently."""

    def encode(self, words: list[str]) -> Iterable[list[int]]:
        """Return the token ids for each string."""


class JsonVocabulary:
    """Adapter for a ``tokenizers`` JSON file.

    Texts are split by the standard byte-level pattern, or on whitespace if the tokenizer drops it.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._byte_level = _is_plain_byte_level(config)
        self._wordwise = _splits_on_whitespace(config)
        added_tokens = sorted(
            (t["content"].encode() for t in config["added_tokens"]), key=len
        )
        self._added_token = re.compile(
            b"|".join(map(re.escape, reversed(added_tokens))) or rb"(?!)"
        )
        self._kind_of_character = np.zeros(1 << 21, np.uint8)

    def pretokens(self, texts: Texts) -> WordSpans:
        """Split texts into spans that can be encoded independently."""
        if self._wordwise:
            return texts.words(NOT_SPACE)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        if self._byte_level:
            added_token_spans = [match.span() for match in self._added_tokens(texts)]
            is_boundary[[offset for span in added_token_spans for offset in span]] = (
                True
            )
            is_boundary |= self._pattern_cuts(texts, is_boundary)
            for start, end in added_token_spans:
                is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return texts.spans(boundaries[:-1], boundaries[1:])

    def encode(self, words: list[str]) -> Iterable[list[int]]:
        """Return the token ids for each string. Literal special tokens map to their special ids."""
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _added_tokens(self, texts: Texts):
        if self._added_token.search(texts.data):
            for start, end in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
                yield from self._added_token.finditer(texts.data, start, end)

    def _pattern_cuts(self, texts: Texts, is_fixed_boundary: np.ndarray) -> np.ndarray:
        """Mark the byte-level pattern's split points; contractions are left to the library."""
        data = np.frombuffer(texts.data, np.uint8)
        char_classes = self._kinds(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            char_classes[1:] != char_classes[:-1]
        ) & ~is_fixed_boundary[1:-1]
        # Split off the last whitespace character before a word; a space attaches to the word.
        last_space = np.flatnonzero(is_boundary[1:] & (char_classes == _SPACE))
        is_boundary[1:] &= (data != ord(" ")) & (data != ord("'"))
        while (is_continuation := data[last_space] >> 6 == 2).any():
            last_space -= is_continuation
        is_boundary[last_space] = True
        return is_boundary

    def _kinds(self, texts: Texts) -> np.ndarray:
        """Return the character class of every byte: whitespace, letter, number or other."""
        char_classes = texts.classify(self._kind_of_byte).copy()
        data = np.frombuffer(texts.data + bytes(3), np.uint8)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        code_points = data[lead_offsets] & (0x7F >> sizes)
        for i in (1, 2, 3):
            code_points = np.where(
                i < sizes, code_points << 6 | data[lead_offsets + i] & 0x3F, code_points
            )
        for code_point in np.unique(
            code_points[self._kind_of_character[code_points] == 0]
        ).tolist():
            self._kind_of_character[code_point] = self._probe(code_point)
        byte_indices = np.minimum(
            concat_ranges(lead_offsets, sizes), len(char_classes) - 1
        )
        char_classes[byte_indices] = np.repeat(
            self._kind_of_character[code_points], sizes
        )
        return char_classes

    @cached_property
    def _kind_of_byte(self) -> bytes:
        return bytes(
            self._probe(byte) if byte < 0x80 else _OTHER for byte in range(256)
        )

    def _probe(self, code_point: int) -> int:
        """Classify a character using the library, whose Unicode tables differ from Python's."""
        if code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF:
            return _OTHER
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        samples = {"a": _LETTER, "1": _NUMBER, ".": _OTHER}
        matching_classes = (
            char_class
            for sample, char_class in samples.items()
            if len(split(sample + chr(code_point))) == 1
        )
        return next(matching_classes, _SPACE)


class SentencePieceVocabulary:
    """Adapter for a SentencePiece model.

    Texts are split only for BPE models whose sole normalization is to prepend a space, and whose
    pieces contain only leading spaces. The space at each split point is dropped, since the library
    prepends it to the next pre-token.
    """

    def __init__(self, definition: bytes):
        # Import lazily so that only jobs using a SentencePiece model need these packages.
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self._processor = SentencePieceProcessor(model_proto=definition)
        self._splits = _is_space_prefixed_bpe(
            sentencepiece_model_pb2.ModelProto.FromString(definition)
        )

    def pretokens(self, texts: Texts) -> WordSpans:
        """Split texts into spans that can be encoded independently."""
        is_space = np.frombuffer(texts.data, np.uint8) == ord(" ")
        follows_word = np.append(False, ~is_space)
        is_text_end = np.zeros(len(is_space) + 1, bool)
        follows_word[
            [match.end() for match in re.finditer(_SPACE_MARKER.encode(), texts.data)]
        ] = False
        follows_word[texts.offsets], is_text_end[texts.offsets] = False, True
        is_delimiter = is_space & follows_word[:-1] & ~is_text_end[1:] & self._splits
        return texts.spans(*nonzero_runs(~is_delimiter, texts.offsets))

    def encode(self, words: list[str]) -> Iterable[list[int]]:
        """Return the token ids for each string. Literal control tokens are treated as plain text."""
        return self._processor.encode(words, num_threads=1)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and len({token["normalized"] for token in added_tokens}) <= 1
    )


def _splits_on_whitespace(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            step in _WORD_PRETOKENIZERS
            for step in get_steps("pre_tokenizer", "pretokenizers")[:1]
        )
        and all(
            re.fullmatch("[!-~]+", token["content"]) for token in config["added_tokens"]
        )
    )


def _is_space_prefixed_bpe(model) -> bool:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = {entry.piece for entry in model.pieces}
    return (
        trainer.model_type == trainer.BPE
        and not trainer.treat_whitespace_as_suffix
        and not (normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces)
        and normalizer.add_dummy_prefix
        and normalizer.escape_whitespaces
        and _SPACE_MARKER in pieces
        and not any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces)
    )
