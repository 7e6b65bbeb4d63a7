"""Near-duplicate vector detection using an inverted multi-index with exact verification.

Each distinct vector is indexed in one cell and probes its nearest cells. A cell's indexed vectors
(``resident_*`` columns) and query vectors (``visitor_*`` columns) are split into blocks. Each task
compares one tile, a pair of such blocks, so a hot cell is spread over many tasks. Matching pairs
are never materialized: for each vector, a task emits a link count and a single edge that keeps the
component connected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import as_matrix, sizes_to_offsets, ragged_range
from tillhouse.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from tillhouse.llm.frames import (
    is_finite_vector,
    join_summary,
    run_steps,
    shuffle_partitions,
    repartition_if_small,
)
from tillhouse.llm.multi_index import (
    Codebooks,
    cells_for_recall,
    fit_codebooks,
    nearest_cells,
    l2_normalize,
)
from tillhouse.operators.ranking import sample_rows
from tillhouse.sources.scratch import materialize

_SAMPLES_PER_CODEWORD = 16
_CELL_KEY = ["label", "dimensions", "cell"]


@dataclass(frozen=True)
class MultiIndexSettings:
    """Similarity threshold and index training settings.

    ``target_recall`` applies to pairs at exactly the ``threshold``; more similar pairs have higher
    recall. The codebooks are fitted on at most ``sample_size`` vectors, and sized for about
    ``cell_size`` vectors of the largest label per cell. A block has about ``block_size`` vectors.
    """

    threshold: float = 0.93
    target_recall: float = 0.99
    sample_size: int = 16_384
    cell_size: int = 32
    block_size: int = 2048

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "the threshold and the target recall must be above 0 and at most 1"
            )


def link_similar_vectors(
    vectors: DataFrame,
    settings: MultiIndexSettings = MultiIndexSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``.

    Rows are linked if their labels match and their double-precision cosine similarity is at least
    the threshold. Without a ``label_column``, all rows are compared. A row has no links if its
    label is null, or its vector is null, zero, or has a null or non-finite element. Vectors of
    different dimensions are never linked. Duplicate rows link to each other, and every row whose id
    equals the component id is kept. Other columns are ignored.
    """
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    is_valid = (
        label.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    with_row_ids = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        label.alias("label"),
        F.when(is_valid, vector).alias("vector"),
    )

    def cluster_vectors() -> DataFrame:
        rows = materialize(with_row_ids)
        grouped = rows.filter(F.col("vector").isNotNull()).groupBy("label", "vector")
        nodes = materialize(
            grouped.agg(F.min("row").alias("node"), F.count("*").alias("copies"))
        )
        indexed = materialize(_with_cells(nodes, _fit_indexes(nodes, settings)))
        edges = materialize(
            _verify_candidates(
                _build_tiles(indexed, settings.block_size), settings.threshold
            )
        )

        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        members = rows.join(
            nodes.join(link_counts, "node", "left"), ["label", "vector"], "left"
        ).select(
            "id",
            F.coalesce("node", "row").alias("node"),
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
        )
        members = materialize(with_component(members, connected_components(edges)))
        component_ids = members.groupBy("component").agg(
            F.min("id").alias("component_id")
        )
        is_canonical = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
        joined = join_summary(members, component_ids, "component")
        return joined.select(
            F.col("id").alias(id_column), "n_links", "component_id", is_canonical
        )

    return run_steps(vectors.sparkSession, cluster_vectors)


def _fit_indexes(
    nodes: DataFrame, settings: MultiIndexSettings
) -> dict[int, tuple[Codebooks, int]]:
    """Fit codebooks and choose a probe count for each vector dimensionality in the sample."""
    max_label_size = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    target_codewords = math.ceil(math.sqrt(max_label_size / settings.cell_size))
    hashed = nodes.select("vector", F.xxhash64("label", "vector").alias("draw"))
    sample = (
        sample_rows(hashed, settings.sample_size, "draw")
        .toArrow()["vector"]
        .combine_chunks()
    )
    dims = sample.value_lengths().to_numpy()
    indexes = {}
    for dim in np.unique(dims).tolist():
        normalized = l2_normalize(as_matrix(sample.filter(dims == dim), np.float64))
        codebooks = fit_codebooks(
            normalized,
            max(min(target_codewords, len(normalized) // _SAMPLES_PER_CODEWORD), 1),
        )
        num_probes = cells_for_recall(
            normalized, codebooks, settings.threshold, settings.target_recall
        )
        indexes[dim] = codebooks, num_probes
    return indexes


def _with_cells(
    nodes: DataFrame, indexes: dict[int, tuple[Codebooks, int]]
) -> DataFrame:
    """Add the ``cells`` to probe. Dimensionalities missing from the sample use a single cell."""
    broadcast_indexes = nodes.sparkSession.sparkContext.broadcast(indexes)

    @F.arrow_udf("array<int>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        num_probes = np.array(
            [broadcast_indexes.value.get(dim, (None, 1))[1] for dim in dims.tolist()]
        )
        offsets = sizes_to_offsets(num_probes)
        cells = np.zeros(offsets[-1], np.int32)
        for dim in broadcast_indexes.value.keys() & set(dims.tolist()):
            mask = dims == dim
            normalized = l2_normalize(as_matrix(vectors.filter(mask), np.float64))
            positions = ragged_range(offsets[:-1][mask], num_probes[mask])
            cells[positions] = nearest_cells(
                normalized, *broadcast_indexes.value[dim]
            ).ravel()
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cells)

    columns = {"dimensions": F.size("vector"), "cells": find_probe_cells("vector")}
    return repartition_if_small(nodes).withColumns(columns)


def _build_tiles(indexed: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of a cell's indexed vectors with each block of its query vectors."""
    indexed = indexed.withColumn("home", F.col("cells")[0])
    queries = indexed.withColumn("cell", F.explode("cells")).drop("cells")
    index_entries = indexed.withColumn("cell", F.col("home"))
    block_counts = queries.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count_if(F.col("cell") == F.col("home")) / block_size).alias(
            "resident_blocks"
        ),
        F.ceil(F.count("*") / block_size).alias("visitor_blocks"),
    )
    block_counts = materialize(block_counts.filter(F.col("resident_blocks") > 0))

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_columns = {
            f"{side}_block": F.pmod(F.xxhash64("node"), f"{side}_blocks"),
            f"{other_side}_block": F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
            ),
        }
        return df.join(block_counts, _CELL_KEY).withColumns(block_columns)

    tiles = replicate_to_tiles(index_entries, "resident", "visitor").unionByName(
        replicate_to_tiles(queries, "visitor", "resident"), allowMissingColumns=True
    )
    return tiles.drop("resident_blocks", "visitor_blocks")


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the ``links`` count and one reachable ``other`` node per tile and linked node."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_index_row = tile["cells"].is_valid().to_numpy()
        index_rows = np.flatnonzero(is_index_row)
        query_rows = np.flatnonzero(~is_index_row)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        normalized = l2_normalize(as_matrix(tile["vector"], np.float64))
        is_linked = normalized[index_rows] @ normalized[query_rows].T >= threshold
        is_linked &= nodes[index_rows, None] != nodes[query_rows]

        # Count each link on both sides, skipping the index side if a reverse probe also counts it.
        query_cells, cell_indices = np.unique(
            tile["home"].to_numpy()[query_rows], return_inverse=True
        )
        has_reverse_probe = np.zeros((len(index_rows), len(query_cells)), bool)
        for probe_cells in as_matrix(tile["cells"].drop_null(), np.int32).T:
            has_reverse_probe |= probe_cells[:, None] == query_cells
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[query_rows] = copies[index_rows] @ is_linked
        link_counts[index_rows] = (
            is_linked & ~has_reverse_probe[:, cell_indices]
        ) @ copies[query_rows]

        index_hits, query_hits = np.nonzero(is_linked)
        roots = local_connected_components(
            len(tile), index_rows[index_hits], query_rows[query_hits]
        )
        mask = (link_counts > 0) | (nodes[roots] != nodes)
        return pa.table(
            {
                "node": nodes[mask],
                "other": nodes[roots][mask],
                "links": link_counts[mask],
            }
        )

    tile_key = [*_CELL_KEY, "resident_block", "visitor_block"]
    partitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), *tile_key)
    return partitioned.groupBy(*tile_key).applyInArrow(
        compare_tile, "node long, other long, links long"
    )
