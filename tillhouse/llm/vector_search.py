"""Exact top-k inner product search over sharded ball trees.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard's tree for one block, and neither side is broadcast. Shards are searched in waves
of increasing size. After each wave, a query's current k-th score becomes the pruning threshold for
all later shards, which return only candidates that can still enter the top k.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import as_matrix
from tillhouse.llm.ball_tree import NO_SCORE, SCORE_LIMIT, build_tree, search_tree
from tillhouse.llm.frames import is_finite_vector, run_steps, shuffle_partitions
from tillhouse.operators.ranking import top_k
from tillhouse.sources.scratch import materialize

_WAVE_GROWTH = 16
_LEAF_ROWS = 256
_MIN_SHARD_ROWS = 2048
# Every double of at least this magnitude is an integer.
_FLOAT_INTEGER_THRESHOLD = 2.0**52


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, as doubles to stay exact beyond the long range.

    Returns null if the vector is null or has a null or non-finite component.
    """

    def safe_floor(x: Column) -> Column:
        return F.when(
            F.abs(x) < _FLOAT_INTEGER_THRESHOLD, F.floor(x).cast("double")
        ).otherwise(x)

    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.when(is_finite_vector(vector), F.transform(scaled, safe_floor))


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: float = 64,
    shard_rows: int = 65_536,
    block_queries: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows per query: ``query_id``, 1-based ``rank``, row id and ``score``.

    The score is the integer inner product of the vectors after ``quantize``; shorter vectors are
    zero-padded. Ties go to the smaller id, and rows with the query's id are excluded. Rows and
    queries with a null id or an invalid vector are dropped. Duplicate rows are separate
    candidates, but queries are deduplicated. Other columns are ignored.

    Vectors of any length are supported. Raises an error if a score in the result is not strictly
    between the minimum and maximum long values.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = rows.sparkSession

    def prepare_vectors(df: DataFrame) -> DataFrame:
        vector = quantize(F.col(vector_column), scale).alias("vector")
        return df.select(F.col(id_column).cast("long").alias("id"), vector).dropna()

    def add_row_ids(df: DataFrame) -> DataFrame:
        return materialize(df.withColumn("number", F.monotonically_increasing_id()))

    def run_search() -> DataFrame:
        corpus_df = add_row_ids(prepare_vectors(rows))
        query_df = add_row_ids(prepare_vectors(queries).distinct())
        num_rows = corpus_df.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_rows // _MIN_SHARD_ROWS
        )
        num_shards = max(math.ceil(num_rows / shard_rows), parallelism, 1)
        num_blocks = max(math.ceil(query_df.count() / block_queries), 1)
        corpus_df = corpus_df.withColumn(
            "shard", F.pmod(F.xxhash64("number"), F.lit(num_shards))
        )
        query_df = query_df.withColumn(
            "block", F.pmod(F.xxhash64("number"), F.lit(num_blocks))
        )

        def select_top_k(hits_df: DataFrame) -> DataFrame:
            return top_k(hits_df, ["number"], [F.desc("score"), "id"], k)

        wave = range(1)
        top_df = select_top_k(
            _search_shards(
                corpus_df,
                query_df.withColumn("floor", F.lit(None)),
                wave,
                num_blocks,
                k,
            )
        )
        while wave := range(wave.stop, min(wave.stop * _WAVE_GROWTH, num_shards)):
            top_df = materialize(top_df)
            thresholds_df = top_df.filter(F.col("rank") == k).select(
                "number", F.col("score").alias("floor")
            )
            hits_df = _search_shards(
                corpus_df,
                query_df.join(thresholds_df, "number", "left"),
                wave,
                num_blocks,
                k,
            )
            top_df = select_top_k(hits_df.unionByName(top_df.drop("rank")))
        message = F.format_string(
            "score of %d for query %d does not fit a long", "id", "query_id"
        )
        in_range = F.col("score").between(NO_SCORE + 1, SCORE_LIMIT - 1)
        score = F.when(in_range, F.col("score")).otherwise(F.raise_error(message))
        return top_df.select(
            "query_id", "rank", F.col("id").alias(id_column), score.alias("score")
        )

    return run_steps(spark, run_search)


def _search_shards(
    corpus_df: DataFrame, query_df: DataFrame, wave: range, num_blocks: int, k: int
) -> DataFrame:
    """Return up to ``k`` hits per query from each shard in ``wave``, scoring at least ``floor``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        is_query = tile["floor"].is_valid().to_numpy()
        ids = tile["id"].to_numpy()
        vectors = as_matrix(tile["vector"], np.float64)
        shard_ids = ids[~is_query]
        shard = vectors[~is_query]
        queries = tile.filter(is_query)
        indices = scores = np.empty((0, k), np.int64)
        if len(shard) and len(queries):
            excluded_ranges = [
                np.searchsorted(shard_ids, ids[is_query], side)
                for side in ("left", "right")
            ]
            thresholds = queries["floor"].to_numpy()
            excluded_ranges = np.array(excluded_ranges).T
            with np.errstate(over="ignore", invalid="ignore"):
                tree = build_tree(shard, _LEAF_ROWS)
                indices, scores = search_tree(
                    tree, shard, vectors[is_query], thresholds, excluded_ranges, k
                )
        is_hit = indices < len(shard)
        query_keys = queries.select(["number", "id"]).take(np.nonzero(is_hit)[0])
        columns = [*query_keys.columns, shard_ids[indices[is_hit]], scores[is_hit]]
        return pa.table(columns, ["number", "query_id", "id", "score"])

    def explode_range(values: range) -> Column:
        return F.explode(F.sequence(F.lit(values.start), F.lit(values.stop - 1)))

    shards_df = corpus_df.filter(F.col("shard").between(wave.start, wave.stop - 1))
    threshold = F.coalesce("floor", F.lit(NO_SCORE))
    tiles_df = shards_df.withColumn(
        "block", explode_range(range(num_blocks))
    ).unionByName(
        query_df.withColumns({"floor": threshold, "shard": explode_range(wave)}),
        allowMissingColumns=True,
    )
    tile_id = ((F.col("shard") - wave.start) * num_blocks + F.col("block")).alias(
        "tile"
    )
    tiles_df = tiles_df.select(tile_id, "number", "id", "vector", "floor")
    num_partitions = min(
        len(wave) * num_blocks, shuffle_partitions(corpus_df.sparkSession)
    )
    grouped = tiles_df.repartition(num_partitions, "tile").groupBy("tile")
    return grouped.applyInArrow(
        search_tile, "number long, query_id long, id long, score long"
    )
