"""Test ProbMinHash, connected components and near-duplicate classes against brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, make_text, make_text_df, words
from tillhouse.llm import minhash
from tillhouse.llm.components import connected_components
from tillhouse.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tillhouse.sources.lookups import create_lookup_table


def shingle_weights(text):
    tokens = text.lower().split()
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(left_weights, right_weights):
    shingles = list(left_weights | right_weights)
    x, y = (
        np.array([weights.get(s, 0) for s in shingles])
        for weights in (left_weights, right_weights)
    )
    is_shared = x * y > 0
    return np.sum(
        1 / np.maximum(x / x[is_shared, None], y / y[is_shared, None]).sum(axis=1)
    )


def reference_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(original_words, num_edits, seed):
    edited_words = list(original_words)
    for index in random.Random(seed).sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{seed}"
    return " ".join(edited_words)


@pytest.mark.parametrize("ending", [" ", "  ", "\r\n", " \n\u3000"])
def test_shingles_ignore_trailing_whitespace(ending):
    text = make_text(12, 1)
    shingles = minhash.weighted_shingles(pa.array([text, text + ending]), 5)
    assert np.array_equal(shingles.of(0)[0], shingles.of(1)[0])


def test_signatures_approximate_exact_similarity():
    base_words = words(120, 1)
    repeated_phrase = make_text(8, 2) + " "
    texts = [
        " ".join(base_words) + " " + repeated_phrase * 9,
        apply_random_edits(base_words, 3, 1) + " " + repeated_phrase,
        repeated_phrase * 40,
        "hi",
    ]
    shingles = minhash.weighted_shingles(pa.array(texts), 5)
    signatures = minhash.compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            shingle_weights(texts[a]), shingle_weights(texts[b])
        )
        assert minhash.probability_jaccard(shingles, a, b) == pytest.approx(expected)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.025
        )
    single_text_signatures = minhash.compute_signatures(
        minhash.weighted_shingles(pa.array(texts[1:2]), 5), 4096
    )
    assert np.array_equal(single_text_signatures[0], signatures[1])


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((79, leaf) for leaf in range(50, 79)), (45, 45)]
    components_df = connected_components(
        create_lookup_table(spark, edges, "node long, other long")
    )
    expected = enumerate(reference_component_labels(80, edges))
    assert dict(components_df.collect()) == {
        node: root for node, root in expected if node != root
    }


def test_classes_match_brute_force_when_buckets_span_many_tiles(spark_at_scale):
    base_words = words(100, 5)
    boilerplate = make_text(70, 6)
    texts = [apply_random_edits(base_words, seed % 4 + 1, seed) for seed in range(70)]
    texts += [f"{boilerplate} {make_text(4 + seed, seed)}" for seed in range(40)]
    texts += [
        " ".join(words(400, 7)[offset : offset + 100]) for offset in range(0, 120, 8)
    ]
    texts += [make_text(60, seed) for seed in range(100, 120)] + [
        make_text(60, 100).upper()
    ] * 40
    random.Random(0).shuffle(texts)
    weights = [shingle_weights(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    expected = reference_component_labels(len(texts), edges)

    docs = make_text_df(spark_at_scale, texts)
    actual = collect_by_id(
        find_near_duplicate_classes(docs, MinHashSettings(block_texts=6))
    )
    assert [tuple(actual[i])[1:] for i in range(len(texts))] == [
        (root, expected.count(root), root == i) for i, root in enumerate(expected)
    ]
    assert 30 < len(set(expected)) < 130


def test_edge_case_rows_are_deduplicated_as_documented(spark):
    long_doc_words = words(60_000, 8)
    unique_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (5, " "),
        (6, "two words"),
        (8, " ".join(long_doc_words)),
    ]
    unique_rows += [
        (10, make_text(30, 1)),
        (10, make_text(30, 2)),
        (None, make_text(30, 3)),
    ]
    duplicate_rows = [
        (4, ""),
        (7, "Two  WORDS"),
        (9, apply_random_edits(long_doc_words, 50, 1)),
        unique_rows[6],
        (None, make_text(30, 2)),
    ]
    ids, texts = zip(*unique_rows, *duplicate_rows)
    docs = make_text_df(spark, texts, ids).withColumns(
        {"key": F.lit("mine"), "kept": F.lit(0)}
    )
    actual = Counter(map(tuple, drop_near_duplicates(docs).collect()))
    assert actual == Counter((*row, "mine", 0) for row in unique_rows)


def test_empty_input_has_no_classes(spark):
    assert find_near_duplicate_classes(make_text_df(spark, [])).collect() == []
