"""Test byte-level BPE encoding against tiktoken, and round-trip decoding to bytes."""

import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.builders import get_physical_plan, written_plans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_mixed_text,
    make_text_df,
    words,
)
from tillhouse.llm import byte_bpe, queries

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(queries.get_tokenizer_path(queries.BYTE_RANKS))


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "expected",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def assert_round_trip(docs, texts, vocabulary, **options):
    encoded_df = byte_bpe.encode(docs, vocabulary, **options)
    rows = encoded_df.withColumn(
        "decoded", byte_bpe.decode("token_ids", vocabulary)
    ).collect()
    reference_encode = make_tiktoken_encoder(vocabulary)
    assert len(rows) == docs.count()
    for row in rows:
        text = texts[row.doc_id or 0] or ""
        assert (row.token_ids, row.decoded) == (reference_encode(text), text.encode())


@pytest.mark.parametrize("lexicon_bytes", [0, 60, 1 << 20])
def test_edge_case_texts_round_trip_for_any_lexicon_size(
    spark, vocabulary, lexicon_bytes
):
    long_words = [
        "a" * 255,
        "a" * 50_001,
        " " * 3000 + "x",
        "".join(words(3000, 1, "cc")),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_words,
        *(make_mixed_text(100, s) for s in range(9)),
        make_mixed_text(50_000, 9),
    ]
    docs = make_text_df(spark, texts).union(
        make_text_df(spark, [None, texts[6]], [None, 6])
    )
    docs = docs.withColumns({"token_ids": F.lit(1), "words": F.lit(2)})
    assert_round_trip(docs, texts, vocabulary, lexicon_bytes=lexicon_bytes)


def test_round_trip_with_shuffled_ranks_and_custom_pattern(spark):
    rng = random.Random(4)
    pieces = sorted(
        {"".join(rng.choices("ab ", k=rng.randint(2, 5))) for _ in range(150)}
    )
    rng.shuffle(pieces)
    ranks = BYTE_RANKS | {
        piece.encode(): 300 + rank for rank, piece in enumerate(pieces)
    }
    texts = ["".join(rng.choices("aab ", k=size)) for size in [*range(60), 300, 2000]]
    assert_round_trip(
        make_text_df(spark, texts), texts, byte_bpe.Vocabulary(ranks, r"(a|b| )+")
    )


def test_handles_empty_input_and_rejects_invalid_input(spark):
    vocabulary = byte_bpe.Vocabulary(BYTE_RANKS)
    assert byte_bpe.encode(make_text_df(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="ranks must be"):
        byte_bpe.Vocabulary(BYTE_RANKS | {b"ab": 1 << 24})
    with pytest.raises(Exception, match="not in the vocabulary"):
        spark.range(1).select(byte_bpe.decode(F.lit([97, 256]), vocabulary)).collect()


def test_encoding_digests_match_tiktoken_for_every_document(
    spark, small_dir, vocabulary
):
    digests = collect_by_id(queries.encoding_digests(spark, small_dir))
    reference_encode = make_tiktoken_encoder(vocabulary)
    for doc_id, doc in collect_by_id(queries.read_corpus(spark, small_dir)).items():
        token_ids = reference_encode(doc.text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc.text.encode()
        checksums = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert digests[doc_id] == (doc_id, len(token_ids), *checksums)


def test_physical_plans_do_not_inline_vocabulary(spark, vocabulary):
    with written_plans() as plans:
        encoded_df = byte_bpe.encode(make_text_df(spark, ["a few words"]), vocabulary)
    assert max(map(len, plans)) < 100_000
    with_pieces_df = encoded_df.withColumn(
        "pieces", byte_bpe.piece_table(spark, vocabulary)
    )
    decoded_df = with_pieces_df.select(
        byte_bpe.decode("token_ids", vocabulary, "pieces").alias("text")
    )
    assert len(get_physical_plan(decoded_df)) < 100_000
    # Neither lookup constant should be projected onto every word or document row.
    assert "AS rank_map" not in plans[-1] and "AS pieces" not in get_physical_plan(
        decoded_df
    )
    assert decoded_df.first().text == b"a few words"
