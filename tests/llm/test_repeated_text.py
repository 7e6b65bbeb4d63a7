"""Test the distributed suffix array against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, make_text, make_text_df
from tillhouse.llm import queries, repeated_text
from tillhouse.llm.repeated_text import find_repeated_spans, remove_repeated_text
from tillhouse.llm.suffix_sort import multikey_quicksort


def find_repeats_brute_force(texts, min_bytes):
    """Yield the repeated spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[text[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    actual = collect_by_id(
        find_repeated_spans(make_text_df(spark, texts), min_bytes=min_bytes, **options)
    )
    assert [(actual[i].spans, actual[i].kept) for i in range(len(texts))] == list(
        find_repeats_brute_force(texts, min_bytes)
    )


def make_texts_with_boilerplate():
    rng = random.Random(1)
    passage = make_text(60, 0, "cc")
    excerpts = [passage[rng.randint(0, 40) : rng.randint(190, 330)] for _ in range(300)]
    return [
        make_text(25, i) + excerpt + make_text(25, -i, "bb")
        for i, excerpt in enumerate(excerpts)
    ]


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_multikey_quicksort_sorts_lexicographically(rows):
    tokens = np.random.default_rng(0).integers(0, 3, (rows, 5)).astype(
        np.uint64
    ) << np.uint64(62)
    assert tokens[multikey_quicksort(tokens)].tolist() == sorted(tokens.tolist())


def test_finds_repeats_at_length_threshold_and_in_periodic_text(spark):
    at_threshold = make_text(90, 1)[:200]
    below_threshold = make_text(90, 2)[:199]
    texts = [
        None,
        "",
        f"A{at_threshold}B",
        at_threshold,
        f"C{below_threshold}D",
        f"E{below_threshold}F",
        "z" * 200,
        "y" * 201,
    ]
    texts += [
        "\0" * 450,
        "abc" * 300,
        make_text(90, 3)[:150],
        make_text(90, 3)[150:],
        make_text(90, 3),
    ]
    texts += [
        make_text(30_000, 4)
        + make_text(50, 5)
        + make_text(30_000, 6)
        + make_text(50, 5),
        "é" * 70_000,
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_finds_dense_repeats_across_bucket_boundaries(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("aab", k=rng.randint(0, 300))) for _ in range(80)] + [
        "c"
    ]
    assert_matches_brute_force(spark, texts, min_bytes, bucket_bytes=1)


@pytest.mark.parametrize("max_splitters", [3, repeated_text.MAX_SPLITTERS])
def test_finds_frequent_boilerplate_exceeding_bucket_size(
    spark_at_scale, monkeypatch, max_splitters
):
    monkeypatch.setattr(repeated_text, "MAX_SPLITTERS", max_splitters)
    assert_matches_brute_force(
        spark_at_scale, make_texts_with_boilerplate(), 200, bucket_bytes=200_000
    )


def test_handles_duplicate_rows_duplicate_ids_and_column_name_collisions(spark):
    text_a, text_b, text_c = (make_text(70, seed) for seed in range(3))
    docs = make_text_df(
        spark, [text_a, text_a, text_b, text_c, None], [1, 1, 1, None, None]
    )
    actual = find_repeated_spans(
        docs.withColumns({"kept": F.lit(0), "key": F.lit("mine")})
    ).collect()
    assert sorted(row.kept.decode() for row in actual) == sorted(
        ["", "", "", text_b, text_c]
    )
    assert {row.key for row in actual} == {"mine"}
    assert find_repeated_spans(make_text_df(spark, [])).collect() == []


def test_output_is_valid_utf8_when_span_splits_multibyte_character(spark):
    passage = make_text(60, 1)
    docs = make_text_df(spark, [f"aé{passage}😀b", f"cĩ{passage}😁d", None, "é"])
    assert sorted(remove_repeated_text(docs).collect()) == [
        (0, "ab"),
        (1, "cd"),
        (2, None),
        (3, "é"),
    ]


def test_report_matches_brute_force_for_every_document(spark, small_dir):
    docs = queries.read_corpus(spark, small_dir).collect()
    report = collect_by_id(queries.repeated_text_report(spark, small_dir))
    for doc, (spans, remaining_bytes) in zip(
        docs, find_repeats_brute_force([doc.text for doc in docs], 200)
    ):
        size = len(doc.text.encode())
        checksum = hashlib.sha256(remaining_bytes).hexdigest()
        assert report[doc.doc_id] == (
            doc.doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            checksum,
        )
