"""Tests for token IDs and counts against the tokenizer libraries' output on unsplit texts."""

import json
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from moodwire.llm import queries
from moodwire.llm.frames import read_corpus_table
from moodwire.llm.texts import Texts
from moodwire.llm.token_counts import (
    MAX_ENTRY_BYTES,
    count_tokens,
    build_token_count_table,
)
from moodwire.llm.tokenization import DEFAULT_TOKENIZER, Encoder, BroadcastTokenizer
from moodwire.llm.vocabularies import JsonVocabulary, SentencePieceVocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows

WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
STRIP_NORMALIZER = {"type": "Strip", "strip_left": True, "strip_right": True}

FRAGMENTS = [
    *"  \n\n\t\r''.!a1é日🙂² \u0085 　́\x1c\x00",
    *["s", "ll", "re", "the", "20", "<|endoftext|>", "<|", "endoftext|>"],
    *["\u2581", "\x0b", "</s>", "Σ", "İ"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    vocabulary = JsonVocabulary((tokenizer_dir / DEFAULT_TOKENIZER).read_bytes())
    return Encoder(vocabulary, cache_entries=200)


def make_json_tokenizer_builder(filename: str, **overrides):
    def build(tokenizer_dir):
        definition = json.dumps(
            json.loads((tokenizer_dir / filename).read_bytes()) | overrides
        )
        reference_tokenizer = Tokenizer.from_str(definition)
        vocabulary = JsonVocabulary(definition.encode())
        return (
            vocabulary,
            lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
        )

    return build


def make_sentencepiece_builder(**normalizer_options):
    def build(tokenizer_dir):
        model = sentencepiece_model_pb2.ModelProto.FromString(
            (tokenizer_dir / PIECES).read_bytes()
        )
        model.normalizer_spec.MergeFrom(
            sentencepiece_model_pb2.NormalizerSpec(**normalizer_options)
        )
        definition = model.SerializeToString()
        return (
            SentencePieceVocabulary(definition),
            SentencePieceProcessor(model_proto=definition).encode,
        )

    return build


# Each value is (builder, expected pre-token count for the text "three plain words").
TOKENIZER_VARIANTS = {
    "words": (make_json_tokenizer_builder(WORDS), 3),
    "spaced words": (
        make_json_tokenizer_builder(WORDS, pre_tokenizer={"type": "WhitespaceSplit"}),
        3,
    ),
    "stripped bytes": (
        make_json_tokenizer_builder(DEFAULT_TOKENIZER, normalizer=STRIP_NORMALIZER),
        1,
    ),
    "pieces": (make_sentencepiece_builder(), 3),
    "pieces without a leading blank": (
        make_sentencepiece_builder(add_dummy_prefix=False),
        1,
    ),
    "pieces of tidied text": (
        make_sentencepiece_builder(remove_extra_whitespaces=True),
        1,
    ),
}


@pytest.fixture(scope="module", params=TOKENIZER_VARIANTS)
def other_kind(request, tokenizer_dir):
    build, pretoken_count = TOKENIZER_VARIANTS[request.param]
    vocabulary, reference_encode = build(tokenizer_dir)
    return Encoder(vocabulary, cache_entries=200), reference_encode, pretoken_count


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(st.none() | TEXTS, max_size=6))
def test_tokenizer_variants_split_only_where_token_ids_are_preserved(other_kind, texts):
    encoder, reference_encode, pretoken_count = other_kind
    assert len(encoder.pretokens(Texts.of(["three plain words"]))) == pretoken_count
    ids, offsets = encoder.encode(Texts.of(texts))
    expected = [reference_encode(text or "") for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, max_examples=1500)
@given(texts=st.lists(st.none() | TEXTS, max_size=6))
def test_token_ids_match_reference_when_cache_overflows(encoder, library_ids, texts):
    ids, offsets = encoder.encode(Texts.of(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_ids, texts)
    )


def test_splits_text_into_individual_pretokens(encoder):
    texts = Texts.of(["Héllo,  wörld 42\n\nagain"])
    spans = encoder.pretokens(texts)
    pretokens = [
        texts.data[start:end].decode()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    assert pretokens == ["Héllo", ",", " ", " wörld", " 42", "\n", "\n", "again"]


def test_counts_tokens_in_edge_case_rows_without_shuffle(tokenizer, library_ids):
    docs = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 120_000, 500)),
        (2, "a" * 30_000),
        (3, "x  <|endoftext|> y"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(docs), "n_tokens"), tokenizer
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(
        rows(counts_df, "doc_id", "n_bytes", "n_tokens", "odd.name"),
        [
            (i, len((text or "").encode()), len(library_ids(text)), "mine")
            for i, text in docs
        ],
    )


def test_token_count_table_keeps_most_frequent_pretokens(
    tokenizer, encoder, library_ids
):
    table = build_token_count_table(
        documents([(1, " zxqv" * 5 + " the" * 4 + " rare")]), tokenizer, 2
    )
    token_counts = table.get(encoder.pretokens(Texts.of([" zxqv the rare"])).hashes)
    assert token_counts.tolist() == [len(library_ids(" zxqv")), 1, -1]


def test_token_count_table_excludes_oversized_pretokens_even_if_frequent(
    tokenizer, encoder
):
    at_limit = "a" * MAX_ENTRY_BYTES
    oversized = "a" * (MAX_ENTRY_BYTES + 1)
    table = build_token_count_table(
        documents([(1, at_limit), *[(2, oversized)] * 5]), tokenizer
    )
    token_counts = table.get(encoder.pretokens(Texts.of([at_limit, oversized])).hashes)
    assert (token_counts > 0).tolist() == [True, False]


def test_counts_tokens_with_sentencepiece_model(spark, dataset, tokenizer_dir):
    path = str(tokenizer_dir / PIECES)
    docs = [
        *EDGE_CASE_ROWS,
        *rows(read_corpus_table(spark, dataset("sample")), "doc_id", "text"),
    ]
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    assert_same_rows(
        rows(
            count_tokens(documents(docs), BroadcastTokenizer(spark, path)),
            "doc_id",
            "n_tokens",
        ),
        [
            (doc_id, len(reference_tokenizer.encode(text or "")))
            for doc_id, text in docs
        ],
    )


def test_rejects_unsupported_tokenizer_file_extension(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="ends in .json or .model"):
        BroadcastTokenizer(spark, str(tokenizer_dir / "byte_bpe_50k.tiktoken"))


def test_counts_tokens_with_word_bpe_tokenizer(spark, tokenizer_dir):
    lowercasing_tokenizer = BroadcastTokenizer(spark, str(tokenizer_dir / WORDS))
    counts_df = count_tokens(
        documents([(1, "A  PHOTO\nof a cat"), (2, "  ")]), lowercasing_tokenizer
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [(1, 5), (2, 0)]


def test_empty_input_returns_no_rows(tokenizer):
    assert rows(count_tokens(documents([]), tokenizer)) == []


def test_token_counts_query_matches_reference(spark, dataset, library_ids):
    docs = rows(read_corpus_table(spark, dataset("sample")), "doc_id", "text")
    counts = [(doc_id, len(library_ids(text))) for doc_id, text in docs]
    report_df = queries.token_counts(spark, dataset("sample"))
    assert rows(report_df, "doc_id", "n_tokens", "over_limit") == [
        (i, n, n > 1024) for i, n in counts
    ]
