"""Reshard a stored corpus with minimal data movement.

A layout is a manifest that maps Parquet files to shards. Resharding solves a minimum-cost flow to
decide how many bytes move from each overfull shard to each underfull one. Bytes are taken as
contiguous blocks from the end of a shard, so few files are affected and only those are rewritten.
The new manifest references all other files in place. Nothing is ever deleted or overwritten.

Planning needs only one value per file and per pair of shards; row data stays on the executors.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.frames import freeing_shuffles, unpack, unused_name, utf8_bytes
from tillhouse.llm.min_cost_flow import solve_min_cost_flow
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import rank_rows
from tillhouse.sources.files import Folder
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.scratch import materialize, scratch_scope

ROW_OVERHEAD_BYTES = 16

_MANIFEST = "manifest.json"
_FIRST, _LAST = -(2**63), 2**63 - 1


class ShardFile(NamedTuple):
    """A Parquet file in a shard. ``size`` is the sum of ``row_size`` over its rows."""

    shard: int
    uri: str
    rows: int
    size: int


class Transfer(NamedTuple):
    """A block of ``size`` bytes to move from the source shard to the target shard."""

    source: int
    target: int
    size: int


@dataclass(frozen=True)
class Layout:
    """The manifest of a sharded corpus. File order determines row order within each shard."""

    schema: StructType
    text_column: str
    files: tuple[ShardFile, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Layout":
        """Load the layout that ``write_shards`` or ``reshard`` committed to ``path``."""
        manifest = json.loads(Folder(spark, path).read_text(_MANIFEST))
        files = tuple(ShardFile(*file) for file in manifest["files"])
        return cls(
            StructType.fromJson(manifest["schema"]), manifest["text_column"], files
        )

    def shard_sizes(self) -> list[int]:
        """Return the size in bytes of each shard, up to the last shard that has a file."""
        sizes = [0] * (max((file.shard for file in self.files), default=-1) + 1)
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes


def row_size(text_column: str = "text") -> Column:
    """Return a row's size: the UTF-8 byte length of its text (0 if null) plus a fixed overhead."""
    return F.length(utf8_bytes(text_column)).cast("long") + ROW_OVERHEAD_BYTES


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shard: Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Layout:
    """Write rows to a new directory, partitioned by ``shard`` (null or negative maps to shard 0).

    Duplicate texts are clustered within each shard so that later transfers can keep them together.
    """
    packed_df = docs.select(
        F.struct("*").alias("row"),
        F.greatest(shard.cast("int"), F.lit(0)).alias("shard"),
        F.xxhash64(text_column).alias("group"),
        F.col(id_column).alias("id"),
    )
    sort_columns = "shard", "group", "id"
    clustered_df = packed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    with freeing_shuffles(docs.sparkSession):
        return _commit_shards(
            clustered_df, output_dir, Layout(docs.schema, text_column, ())
        )


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[float],
    cost: Callable[[int, int], float] | None = None,
) -> list[Transfer]:
    """Plan the minimum-cost transfers that fill the new shards in proportion to ``capacities``.

    Shard ``i`` in ``sizes`` keeps its index, and a shard without a capacity is drained. Only
    surplus bytes move, which minimises data movement. ``cost(source, target)`` gives the per-byte
    cost of a route, e.g. higher across racks. By default all routes cost the same.
    """
    if not capacities or min(capacities) < 0 or not sum(capacities):
        raise ValueError("capacities must not be negative, and one must be positive")
    cumulative = list(accumulate(map(Fraction, capacities)))
    target_sizes = np.diff(
        [0, *(sum(sizes) * bound // cumulative[-1] for bound in cumulative)]
    )
    surplus = np.zeros(max(len(sizes), len(target_sizes)), np.int64)
    surplus[: len(sizes)] = sizes
    surplus[: len(target_sizes)] -= target_sizes
    sources = np.flatnonzero(surplus > 0).tolist()
    targets = np.flatnonzero(surplus < 0).tolist()
    costs = np.ones((len(sources), len(targets)))
    if cost and sources:
        costs[:] = [[cost(source, target) for target in targets] for source in sources]
    flow = solve_min_cost_flow(surplus[sources], -surplus[targets], costs)
    return [
        Transfer(sources[i], targets[j], int(flow[i, j])) for i, j in np.argwhere(flow)
    ]


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: Sequence[float],
    output_dir: str,
    *,
    cost: Callable[[int, int], float] | None = None,
    slack: float = 0.01,
) -> Layout:
    """Apply ``plan_transfers``, writing the affected files and a manifest to a new directory.

    Each block ends at the row boundary nearest its planned size. To keep a file's duplicate texts
    together, the boundary may shift by up to ``slack`` times the average shard size, or by one row;
    larger groups are split. All rows and columns are preserved, including duplicates and nulls. An
    empty layout stays empty.
    """
    sizes = layout.shard_sizes()
    blocks = _blocks_by_file(layout, plan_transfers(sizes, capacities, cost))
    unchanged_files = tuple(file for file in layout.files if file.uri not in blocks)
    with freeing_shuffles(spark), scratch_scope(spark):
        starts = _resolve_block_starts(
            spark, layout, blocks, slack * sum(sizes) / len(capacities)
        )
        routes_df = create_lookup_table(
            spark,
            list(starts.items()),
            "uri string, blocks array<struct<group: long, index: long, shard: int>>",
        )
        df = lookup_join(
            _scan_files(spark, layout, list(blocks)),
            routes_df,
            "uri",
            spread_by="index",
        )
        position = F.struct("group", "index")
        started_blocks = F.filter(
            "blocks", lambda block: block.dropFields("shard") <= position
        )
        routed_df = df.withColumn("shard", F.element_at(started_blocks, -1)["shard"])
        return _commit_shards(
            routed_df, output_dir, replace(layout, files=unchanged_files)
        )


def read_shards(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read all rows, adding or replacing ``shard`` and ``slot`` (contiguous from 0 per shard)."""
    row_counts, file_offsets = defaultdict(int), []
    for file in layout.files:
        file_offsets.append((file.uri, file.shard, row_counts[file.shard]))
        row_counts[file.shard] += file.rows
    manifest_df = create_lookup_table(
        spark, file_offsets, "uri string, shard int, first_slot long"
    )
    df = _scan_files(spark, layout, [file.uri for file in layout.files])
    joined_df = lookup_join(df, manifest_df, "uri", spread_by="index")
    return unpack(
        joined_df.withColumn("slot", F.col("first_slot") + F.col("index")),
        "shard",
        "slot",
    )


def _scan_files(spark: SparkSession, layout: Layout, uris: list[str]) -> DataFrame:
    """Read files or directories, adding each row's file URI, row index, size and text hash."""
    reader = spark.read.schema(layout.schema).option("recursiveFileLookup", True)
    df = reader.parquet(*map(unquote, uris))
    metadata = df.metadataColumn("_metadata")
    return df.select(
        F.struct("*").alias("row"),
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("index"),
        row_size(layout.text_column).alias("size"),
        F.xxhash64(layout.text_column).alias("group"),
    )


def _commit_shards(
    routed_df: DataFrame, output_dir: str, base_layout: Layout
) -> Layout:
    """Write rows partitioned by ``shard``, then commit a manifest of the existing and new files."""
    spark = routed_df.sparkSession
    target = Folder(routed_df.sparkSession, output_dir)
    partition_column = unused_name(unpack(routed_df), "shard")
    output_df = unpack(
        routed_df.withColumnRenamed("shard", partition_column), partition_column
    )
    output_df.write.partitionBy(partition_column).parquet(f"{target.path}/data")

    rows_by_file = _scan_files(
        spark, base_layout, [quote(f"{target.path}/data")]
    ).groupBy("uri")
    shard = F.regexp_extract("uri", r"=(\d+)/[^/]+$", 1).cast("int")
    file_stats_df = rows_by_file.agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    new_files = sorted(
        ShardFile(*file) for file in file_stats_df.select(shard, "*").collect()
    )
    layout = replace(base_layout, files=(*base_layout.files, *new_files))
    target.add_text(
        _MANIFEST, json.dumps(vars(layout) | {"schema": layout.schema.jsonValue()})
    )
    return layout


def _blocks_by_file(
    layout: Layout, transfers: list[Transfer]
) -> dict[str, list[tuple[int, int]]]:
    """Map each file with outgoing rows to the (byte offset, target shard) of each of its blocks."""
    remaining_files = defaultdict(list)
    blocks = defaultdict(list)
    for file in layout.files:
        remaining_files[file.shard].append((file.uri, file.size))
    for source, target, pending_bytes in transfers:
        while pending_bytes:
            uri, available_bytes = remaining_files[source].pop()
            block_size = min(pending_bytes, available_bytes)
            blocks[uri].insert(0, (available_bytes - block_size, target))
            pending_bytes -= block_size
            if block_size < available_bytes:
                remaining_files[source].append((uri, available_bytes - block_size))
    for shard, files in remaining_files.items():
        if files and (last_uri := files[-1][0]) in blocks:
            blocks[last_uri].insert(0, (0, shard))
    return dict(blocks)


def _resolve_block_starts(
    spark: SparkSession,
    layout: Layout,
    blocks: dict[str, list[tuple[int, int]]],
    slack: float,
) -> dict[str, list[tuple[int, int, int]]]:
    """Resolve each block's byte offset to its starting (group, index) position."""
    split_points = [
        (uri, offset)
        for uri, entries in blocks.items()
        for offset, _ in entries
        if offset
    ]
    splits_df = create_lookup_table(spark, split_points, "uri string, offset long")
    df = _scan_files(spark, layout, sorted({uri for uri, _ in split_points})).drop(
        "row"
    )
    df = rank_rows(
        materialize(df), ["group", "index"], by=["uri"], running={"end": "size"}
    )
    df = df.withColumn("start", F.col("end") - F.col("size"))
    group_bounds_df = df.groupBy("uri", "group").agg(
        F.min("start").alias("group_start"), F.max("end").alias("group_end")
    )
    has_split = (F.col("start") <= F.col("offset")) & (F.col("offset") < F.col("end"))
    boundary_df = lookup_join(
        df, splits_df, "uri", "inner", condition=has_split, spread_by="index"
    )

    positions = defaultdict(lambda: (_FIRST, _FIRST))
    for row in boundary_df.join(group_bounds_df, ["uri", "group"]).collect():
        shift, index = min(
            (row.offset - row.group_start, 0), (row.group_end - row.offset, _LAST)
        )
        if shift > max(slack, row.size):
            index = row["index"] + (row.end - row.offset < row.offset - row.start)
        positions[row.uri, row.offset] = row.group, index
    return {
        uri: [(*positions[uri, offset], shard) for offset, shard in entries]
        for uri, entries in blocks.items()
    }
