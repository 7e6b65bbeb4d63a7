"""Near-duplicate detection: ProbMinHash, LSH banding, exact verification, connected components.

Texts whose signatures match in a band share a bucket, and every pair in a bucket is either compared
or already connected. Candidate pairs are never materialized. Instead, texts are shuffled into
tiles of bounded size and compared there, and each tile emits at most one edge per text:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with its hub, the lowest node with which it shares a bucket. This connects
   a large group of near duplicates in linear time.
3. In buckets that still contain multiple components, the nodes outside the largest component are
   compared with all other nodes in the bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sizes_to_offsets, slice_text_batches
from tillhouse.llm.components import connected_components, with_component
from tillhouse.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_summary,
    run_steps,
    shuffle_partitions,
    unpack,
    repartition_if_small,
)
from tillhouse.llm.memory import map_batches
from tillhouse.llm.minhash import (
    band_keys,
    merge_similar,
    compute_signatures,
    weighted_shingles,
)
from tillhouse.operators.ranking import keep_first
from tillhouse.sources.scratch import materialize

_SIGNATURE_BATCH_BYTES = 512 << 10
# Even the shortest text needs thousands of ProbMinHash samples, so a byte limit alone does not
# bound memory usage.
_SIGNATURE_BATCH_ROWS = 512


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and sizing parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_slots) ** bands``:
    by default 8 in 100,000 at 0.8, and 2 in 10 million at 0.85. A tile compares two blocks, each
    limited to roughly ``block_texts`` texts or ``block_bytes`` bytes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_slots: int = 7
    block_texts: int = 768
    block_bytes: int = 3 << 20


def find_near_duplicate_classes(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (the class's smallest id), ``class_size`` and ``kept``.

    A class contains all documents connected by identical text or by a verified similarity of at
    least the threshold; texts are never truncated. Exactly one row per class is kept, one with the
    smallest id, even if rows or ids are duplicated; null ids sort last. Each null text forms its
    own class, and a text without words matches only identical texts. Other columns are ignored.
    """
    classes = _compute_classes(docs, settings, id_column, text_column)
    return classes.select(
        F.col("id").alias(id_column), "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_classes`` keeps, with all columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    representatives = _compute_classes(docs, settings, id_column, text_column).filter(
        "kept"
    )
    packed = docs.select(
        *document_key(id_column, text_column), F.struct("*").alias("row")
    )
    deduplicated = keep_first(
        packed, DOCUMENT_KEY, [F.xxhash64(F.col("row").cast("string"))]
    )
    return unpack(deduplicated.join(representatives, DOCUMENT_KEY, "semi"))


def _compute_classes(
    docs: DataFrame, settings: MinHashSettings, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        *document_key(id_column, text_column),
        F.col(id_column).cast("long").alias("id"),
        F.make_valid_utf8(text_column).alias("text"),
    )

    def cluster_documents() -> DataFrame:
        hashed = materialize(_compute_band_keys(texts, settings))
        nodes = hashed.groupBy("digest").agg(F.min("row").alias("node"))
        rows = join_summary(hashed.drop("bands"), nodes, "digest", "left").drop(
            "digest"
        )
        rows = materialize(rows.withColumn("node", F.coalesce("node", "row")))
        distinct = rows.filter(F.col("row") == F.col("node"))

        members = materialize(
            _find_candidate_buckets(distinct.join(hashed.select("row", "bands"), "row"))
        )
        candidates = distinct.join(members, "node", "semi").select(
            *DOCUMENT_KEY, "node"
        )
        with_text = texts.join(candidates, DOCUMENT_KEY).select("node", "text")
        node_texts = materialize(keep_first(with_text, ["node"], ["text"]))

        components = connected_components(
            _find_similar_pairs(_bucket_by_hub(members), node_texts, settings)
        )
        unresolved = materialize(
            _find_unresolved_buckets(materialize(with_component(members, components)))
        )
        if not unresolved.isEmpty():
            edges = _find_similar_pairs(unresolved, node_texts, settings)
            components = connected_components(
                edges.union(components.select("node", "root"))
            )
        return _assign_duplicate_classes(with_component(rows, components))

    return run_steps(docs.sparkSession, cluster_documents)


def _compute_band_keys(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Replace each text with its digest, size and band keys, and add a unique row id."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk.slice(start, _SIGNATURE_BATCH_ROWS)
            for chunk in slice_text_batches(batches, _SIGNATURE_BATCH_BYTES)
            for start in range(0, chunk.num_rows, _SIGNATURE_BATCH_ROWS)
        )
        for chunk in chunks:
            shingles = weighted_shingles(chunk["text"], settings.shingle_words)
            signatures = compute_signatures(
                shingles, settings.bands * settings.band_slots
            )
            has_words = np.diff(shingles.offsets) > 0
            bands = pa.ListArray.from_arrays(
                sizes_to_offsets(has_words * settings.bands).astype(np.int32),
                band_keys(signatures, settings.bands)[has_words].ravel(),
            )
            yield chunk.drop_columns("text").append_column("bands", bands)

    min_size = settings.block_bytes // settings.block_texts
    with_metadata = repartition_if_small(texts).withColumns(
        {
            "digest": F.unhex(F.sha2("text", 256)),
            "size": F.greatest(F.octet_length("text"), F.lit(min_size)),
        }
    )
    schema = "key long, tag long, id long, digest binary, size int, bands array<long>"
    return map_batches(with_metadata, hash_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, deduplicating buckets with the same members."""
    banded = nodes.select("node", "size", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.count("*").alias("nodes"),
        F.min("node").alias("hub"),
        F.bit_xor(F.xxhash64("node")).alias("bucket"),
    )
    members = join_summary(banded, buckets.filter(F.col("nodes") > 1), "band")
    return members.select("bucket", "hub", "node", "size").distinct()


def _bucket_by_hub(members: DataFrame) -> DataFrame:
    """Regroup nodes by their lowest hub into one bucket per hub, with the hub as its leader."""
    node_hubs = members.groupBy("node", "size").agg(F.min("hub").alias("hub"))
    is_hub = F.col("node") == F.col("hub")
    hub_members = node_hubs.union(
        members.filter(is_hub).select("node", "size", "hub")
    ).distinct()
    bucket_columns = {
        "bucket": F.col("hub"),
        "component": F.col("node"),
        "leads": is_hub,
    }
    return materialize(hub_members.withColumns(bucket_columns))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with multiple components, marking nodes outside the largest as leaders."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("size")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max(F.struct("size", "component"))["component"].alias("largest"),
    )
    unresolved = join_summary(members, buckets.filter(F.col("parts") > 1), "bucket")
    return unresolved.withColumn("leads", F.col("component") != F.col("largest"))


def _build_tiles(members: DataFrame) -> DataFrame:
    """Assign nodes to bounded tiles so each leader is compared with all other nodes in its bucket.

    Leaders are hashed into a bucket's first blocks, and the other nodes into blocks starting at the
    last leader block. A tile pairs a leader block with itself or a later block, so a small bucket
    is a single tile.
    """
    is_leader = F.col("leads")
    block_counts = members.groupBy("bucket").agg(
        F.greatest(F.ceil(F.sum(F.when(is_leader, F.col("load")))), F.lit(1)).alias(
            "leading"
        ),
        F.greatest(F.ceil(F.sum(F.when(~is_leader, F.col("load")))), F.lit(1)).alias(
            "following"
        ),
    )
    leader_blocks = F.col("leading")
    follower_blocks = F.col("following")
    node_hash = F.xxhash64("node")
    block = F.when(is_leader, F.pmod(node_hash, leader_blocks)).otherwise(
        leader_blocks - 1 + F.pmod(node_hash, follower_blocks)
    )
    last_paired_block = F.when(
        block < leader_blocks, leader_blocks + follower_blocks - 2
    ).otherwise(leader_blocks - 1)
    paired = join_summary(members, block_counts, "bucket").withColumns(
        {"block": block, "partner": F.explode(F.sequence(F.lit(0), last_paired_block))}
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return paired.select(tile.alias("tile"), "node", "component")


def _find_similar_pairs(
    members: DataFrame, node_texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges connecting the components of all similar texts that share a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        shingles = weighted_shingles(
            tile["text"].combine_chunks(), settings.shingle_words
        )
        new_labels = merge_similar(shingles, old_labels, settings.threshold)
        return pa.table(
            {
                "node": old_labels[old_labels != new_labels],
                "other": new_labels[old_labels != new_labels],
            }
        )

    tiles = _build_tiles(
        members.withColumn("load", F.col("size") / settings.block_bytes)
    )
    tile_texts = tiles.join(node_texts, "node").select("tile", "component", "text")
    tile_texts = tile_texts.repartition(
        shuffle_partitions(members.sparkSession), "tile"
    )
    return tile_texts.groupBy("tile").applyInArrow(
        find_tile_edges, "node long, other long"
    )


def _assign_duplicate_classes(df: DataFrame) -> DataFrame:
    classes = df.groupBy("component").agg(
        F.min("id").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min(F.struct(F.isnull("id"), *DOCUMENT_KEY, "row"))["row"].alias("first_row"),
    )
    is_representative = (F.col("row") == F.col("first_row")).alias("kept")
    joined = join_summary(df, classes, "component")
    return joined.select(
        *DOCUMENT_KEY, "id", "class_id", "class_size", is_representative
    )
