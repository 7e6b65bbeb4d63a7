"""Test the inverted multi-index and similarity links against brute-force pairwise comparison."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id
from tillhouse.llm import multi_index
from tillhouse.llm.embedding_duplicates import MultiIndexSettings, link_similar_vectors
from tillhouse.sources.lookups import create_lookup_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(spark):
    """Return clustered embeddings and their expected adjacency matrix.

    There are many small clusters with cosine similarities on both sides of the threshold, and
    one large cluster.
    """
    rng = np.random.default_rng(1)
    cluster_ids = np.concatenate([rng.integers(1, 400, 1600), np.zeros(100, int)])
    vectors = rng.normal(size=(400, 33))[cluster_ids] + rng.normal(
        0, 0.28, (len(cluster_ids), 33)
    )
    vectors[-30:] = vectors[-31]
    labels = rng.integers(0, 2, len(cluster_ids))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    rows = zip(range(len(cluster_ids)), vectors.tolist(), labels.tolist())
    return create_lookup_table(spark, rows, EMBEDDINGS_SCHEMA), adjacency


def column_to_array(rows_by_id, column):
    return np.array([rows_by_id[vec_id][column] for vec_id in range(len(rows_by_id))])


def test_nearest_cells_are_ordered_by_distance():
    vectors = multi_index.l2_normalize(np.random.default_rng(0).normal(size=(200, 7)))
    codebooks = multi_index.fit_codebooks(vectors, 6)
    centroids = np.array(
        [[*first, *second] for first in codebooks[0] for second in codebooks[1]]
    )
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    for count in (1, 4, 36):
        assert np.array_equal(
            multi_index.nearest_cells(vectors, codebooks, count), expected[:, :count]
        )


def test_recall_near_similarity_threshold(spark):
    vectors_df, adjacency = make_clustered_vectors(spark)
    actual = column_to_array(
        collect_by_id(link_similar_vectors(vectors_df), "vec_id"), "n_links"
    )
    expected = adjacency.sum(1) - 1
    assert np.all(actual <= expected) and actual.sum() % 2 == 0
    assert actual[:1600].sum() >= 0.98 * expected[:1600].sum() > 1000


def test_finds_all_links_when_cell_spans_many_tiles(spark_at_scale):
    vectors_df, adjacency = make_clustered_vectors(spark_at_scale)
    single_cell_settings = MultiIndexSettings(cell_size=10_000, block_size=150)
    actual = collect_by_id(
        link_similar_vectors(vectors_df, single_cell_settings), "vec_id"
    )
    ids = component_ids = np.arange(len(adjacency))
    for _ in range(30):
        component_ids = np.where(adjacency, component_ids, len(adjacency)).min(axis=1)
    assert np.array_equal(column_to_array(actual, "n_links"), adjacency.sum(axis=1) - 1)
    assert np.array_equal(column_to_array(actual, "component_id"), component_ids)
    assert np.array_equal(column_to_array(actual, "kept"), component_ids == ids)


def test_edge_case_vectors_link_as_documented(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    singletons = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 1),
        (33, [1.0], 0),
    ]
    singletons += [(34, [1.0, 1.0, 0.0], 0), (35, [-1.0, -1.0], 0)]
    linked = [
        (1, [1.0, 1.0], 0),
        (2, [1e200, 1e200], 0),
        *[(3, [1e-200, 1e-200], 0)] * 2,
    ]
    linked += [(None, [2.0, 2.1], 0)]
    vectors_df = create_lookup_table(
        spark, linked + singletons, EMBEDDINGS_SCHEMA
    ).withColumn("n_links", F.lit("old"))
    expected = [(i, 4, 1, i == 1) for i, _, _ in linked] + [
        (i, 0, i, True) for i, _, _ in singletons
    ]
    actual = map(tuple, link_similar_vectors(vectors_df).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_has_no_links(spark):
    assert (
        link_similar_vectors(
            create_lookup_table(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
