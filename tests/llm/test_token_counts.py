"""Tests that chunked tokenization matches encoding the full text in a single call."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_mixed_text,
    make_text,
    make_text_df,
)
from tillhouse.llm import queries
from tillhouse.llm.token_counts import count_tokens, encode_in_chunks

ALIGNMENT_EDGE_CASES = [
    "ab" * 900,
    "x" + " " * 900 + "y z",
    "e" + "̣" * 700 + "̂ a b",
    "'s" * 500,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return queries.get_tokenizer_path(request.param)


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(7, 1), (64, 40), (301, 128)])
def test_chunked_encoding_matches_full_text_encoding(
    tokenizer_file, chunk_chars, overlap_chars
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for text in [
        *ALIGNMENT_EDGE_CASES,
        "<|endoftext|>" * 80,
        *(make_mixed_text(200, seed) for seed in range(12)),
    ]:
        chunks = encode_in_chunks(tokenizer, text, chunk_chars, overlap_chars)
        assert [token for ids in chunks for token in ids] == whole(tokenizer, text)


def test_long_text_is_encoded_in_bounded_chunks(tokenizer_file):
    text = f"{make_text(3000, 1)} {'ab' * 400} {make_text(3000, 2)}"
    chunks = list(encode_in_chunks(Tokenizer.from_file(tokenizer_file), text, 500, 64))
    assert len(chunks) > 50 and max(map(len, chunks)) < 1500


@pytest.mark.parametrize("splits_words", [False, True])
def test_token_counts_are_exact_for_edge_cases(spark, tokenizer_file, splits_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *ALIGNMENT_EDGE_CASES,
        make_mixed_text(300, 1),
        make_mixed_text(20_000, 2),
    ]
    docs_df = make_text_df(spark, texts).withColumns(
        {"n_tokens": F.lit("old"), "id": F.lit(0)}
    )
    counts_df = count_tokens(
        docs_df.union(docs_df), tokenizer_file, splits_words=splits_words
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (i, len((t or "").encode()), len(whole(tokenizer, t)))
        for i, t in enumerate(texts)
    ]
    assert sorted(counts_df.collect()) == sorted(expected * 2)


def test_empty_tables_and_null_ids(spark, tokenizer_file):
    assert count_tokens(make_text_df(spark, []), tokenizer_file).collect() == []
    assert count_tokens(
        make_text_df(spark, ["a"], [None]), tokenizer_file
    ).collect() == [(None, 1, 1)]


def test_job_counts_tokens_for_every_document(spark, small_dir):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    counts = collect_by_id(queries.document_token_counts(spark, small_dir))
    for doc_id, doc in collect_by_id(queries.read_corpus(spark, small_dir)).items():
        token_count = len(whole(tokenizer, doc.text))
        assert counts[doc_id] == (
            doc_id,
            len(doc.text.encode()),
            token_count,
            token_count > 2048,
        )
