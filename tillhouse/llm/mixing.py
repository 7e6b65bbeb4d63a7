"""Mix sources to target weights with proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. For a source with weight ``w``, block
``j`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is
assigned to the released block with the earliest deadline. This meets all deadlines, so after any
``t`` slots every source is less than one block away from ``w * t``.

Weights, blocks and slots are all DataFrames, so the number of sources is not limited. A document's
slot is derived from its rank within its source. No Python runs on the executors.
"""

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import DEFAULT_SEED
from tillhouse.functions.numbers import integer_divide
from tillhouse.llm.deadlines import SLOT_LIMIT, assign_slots
from tillhouse.llm.frames import freeing_shuffles, unpack
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import rank_rows
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.scratch import materialize

# Catch-all weight key: all unlisted sources, including null, are treated as a single source.
OTHER_SOURCES = None

# A mapping from source to weight, or a DataFrame with one (``source``, ``weight``) row per source.
Weights = Mapping[str | None, float] | DataFrame

# Precision of the sum of all shares. This leaves 13 of a decimal's 38 digits for block counts.
_SHARE_DIGITS = 25


def temperature_weight_table(
    docs: DataFrame, temperature: float = 2.0, *, source_column: str = "source"
) -> DataFrame:
    """Return each ``source`` with a ``weight`` of ``document_count ** (1 / temperature)``.

    Temperature 1 preserves the source distribution, and higher values flatten it. Null sources
    form a single group.
    """
    counts = docs.groupBy(F.col(source_column).cast("string").alias("source")).count()
    return counts.select("source", F.pow("count", 1 / temperature).alias("weight"))


def temperature_weights(
    docs: DataFrame, temperature: float = 2.0, *, source_column: str = "source"
) -> dict[str | None, float]:
    """Collect ``temperature_weight_table`` into a dictionary for inspection or manual tuning."""
    return dict(
        temperature_weight_table(
            docs, temperature, source_column=source_column
        ).collect()
    )


def schedule_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_rows: int = 1,
    max_exhausted_weight: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's ``weight``, ``release``, ``deadline``, ``slot``, ``position`` and ``in_mix``.

    Ordering by ``position`` interleaves the sources in blocks of ``block_rows``. Within the mix, the
    slots of an exhausted source stay empty. The mix ends once exhausted sources account for more
    than ``max_exhausted_weight`` of the total weight, so a tiny source does not end it; later rows
    are not ``in_mix``. ``weight`` is the source's normalized weight, with precision limited to 25
    digits of the total. Raises ``ValueError`` if a weight is so small that its positions could
    overflow a long.

    All input rows are returned. Rows from a source without weight get null schedule columns and are
    not in the mix. Duplicate rows, and rows with null or duplicate ids, get distinct positions.
    Deadline ties are broken by source name. Document text does not affect the schedule. Existing
    columns with the output names are overwritten.
    """
    if block_rows < 1:
        raise ValueError("blocks must hold a row")
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = create_lookup_table(
            spark, weight_rows, "source string, weight double"
        )
    packed = docs.select(
        F.struct("*").alias("row"),
        F.col(source_column).cast("string").alias("source"),
        F.xxhash64(F.lit(seed), id_column).alias("draw"),
    )
    with freeing_shuffles(spark):
        lanes = _build_lanes(weights)
        ranked = rank_rows(_with_lane(packed, lanes), ["draw"], by=["lane"])
        lane_counts = lanes.join(ranked.groupBy("lane").count(), "lane", "left").fillna(
            0, "count"
        )
        schedule = _schedule_blocks(
            materialize(lane_counts.filter("share > 0")),
            block_rows,
            max_exhausted_weight,
        )

    row_index = F.col("rank") - 1
    with_blocks = ranked.withColumn("block", integer_divide(row_index, block_rows))
    schedule_columns = {
        "weight": F.coalesce("weight", F.lit(0.0)),
        "release": F.col("release"),
        "deadline": F.col("deadline"),
        "slot": F.col("slot"),
        "position": F.col("slot") * block_rows + row_index % block_rows,
        "in_mix": F.coalesce("in_mix", F.lit(False)),
    }
    return unpack(
        with_blocks.join(schedule, ["lane", "block"], "left").withColumns(
            schedule_columns
        ),
        *schedule_columns,
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_rows: int = 1,
) -> DataFrame:
    """Return the rows that ``schedule_mix`` includes in the mix, unchanged and in schedule order."""
    packed = docs.select(
        F.struct("*").alias("document"),
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
    )
    scheduled = schedule_mix(packed, weights, block_rows=block_rows)
    return scheduled.filter("in_mix").orderBy("position").select("document.*")


def _build_lanes(weights: DataFrame) -> DataFrame:
    """Return each ``source`` with its ``lane`` (rank by name) and ``share`` (integer weight)."""
    source, weight = F.col("source"), F.col("weight")
    weights = materialize(weights.select(source.cast("string"), weight.cast("double")))
    num_rows, num_sources, num_valid, total_weight = weights.agg(
        F.count("*"),
        F.count_distinct(F.struct(source)),
        F.count_if((weight >= 0) & (weight < math.inf)),
        F.coalesce(F.sum(weight), F.lit(0.0)),
    ).first()
    if num_valid < num_rows or total_weight == math.inf:
        raise ValueError("weights must be finite and not negative")
    if num_sources < num_rows:
        raise ValueError("a source can have only one weight")
    # Shift the decimal point in the string representation to keep ratios like 0.6 to 0.4 exact.
    parts = F.split(weight.cast("string"), "E")
    shift = _SHARE_DIGITS - 1 - Decimal(total_weight).adjusted()
    exponent = F.coalesce(F.get(parts, 1).cast("int"), F.lit(0)) + shift
    scaled_weight = F.concat_ws("E", parts[0], exponent.cast("string")).cast(
        "decimal(38, 0)"
    )
    share = (
        F.when(weight > 0, F.greatest(scaled_weight, F.lit(1)))
        .otherwise(0)
        .alias("share")
    )
    ranked = rank_rows(weights, [source.asc_nulls_last()], rank="lane")
    return materialize(ranked.select(source, "lane", share))


def _with_lane(df: DataFrame, lanes: DataFrame) -> DataFrame:
    """Replace ``source`` with its ``lane``, falling back to the ``OTHER_SOURCES`` lane, then -1."""
    fallback = lanes.filter(F.col("source").isNull()).first()
    lane = F.coalesce("lane", F.lit(fallback.lane if fallback else -1))
    joined = lookup_join(df, lanes.select("source", "lane"), "source", spread_by="draw")
    return joined.withColumn("lane", lane).drop("source")


def _schedule_blocks(
    lane_counts: DataFrame, block_rows: int, max_exhausted_weight: float
) -> DataFrame:
    """Schedule every ``block``, given the ``share`` and row ``count`` of each ``lane``."""
    share = F.col("share")
    block = F.col("block")
    row_count = F.col("count")
    num_lanes, total_shares, max_rows_per_share = lane_counts.agg(
        F.count("*"),
        F.sum(share),
        F.max((row_count + block_rows) / share.cast("double")),
    ).first()
    total_shares = total_shares or Decimal(1)
    if (max_rows_per_share or 0) * float(total_shares) >= SLOT_LIMIT:
        raise ValueError("a weight is so small that its positions might not fit a long")
    total_shares_lit = F.lit(total_shares)
    slot_bounds = {
        "release": integer_divide(block * total_shares_lit, share),
        "deadline": _ceil_divide((block + 1) * total_shares_lit, share),
    }
    max_exhausted_share = Decimal(
        math.floor(total_shares * Decimal(str(min(max_exhausted_weight, 1))))
    )
    first_incomplete = lane_counts.withColumn(
        "block", integer_divide(row_count, block_rows)
    )

    def find_mix_end(incomplete_blocks: DataFrame, time_column: str) -> int | None:
        cumulative = rank_rows(
            incomplete_blocks, [time_column, "lane"], running={"dry": "share"}
        )
        return (
            cumulative.filter(F.col("dry") > max_exhausted_share)
            .agg(F.min(time_column))
            .first()[0]
        )

    # Pad exhausted sources with empty blocks to reserve their slots up to the latest possible end.
    latest_end = (
        find_mix_end(first_incomplete.withColumns(slot_bounds), "deadline") or 0
    )
    num_blocks = F.greatest(
        _ceil_divide(row_count, F.lit(block_rows)),
        _ceil_divide(share * latest_end, total_shares_lit),
    )
    blocks = _explode_blocks(
        lane_counts.select("lane", "share", num_blocks.alias("blocks"))
    )
    blocks = materialize(
        blocks.withColumns(slot_bounds).select("lane", "block", *slot_bounds)
    )
    scheduled = assign_slots(blocks, num_lanes)
    end_slot = find_mix_end(first_incomplete.join(scheduled, ["lane", "block"]), "slot")
    weights = lane_counts.select(
        "lane", (share.cast("double") / float(total_shares)).alias("weight")
    )
    in_mix = F.lit(True) if end_slot is None else F.col("slot") < end_slot
    return scheduled.join(weights, "lane").withColumn("in_mix", in_mix)


def _explode_blocks(lanes: DataFrame, chunk_size: int = 1024) -> DataFrame:
    """Explode each lane's ``blocks`` count into one row per ``block``, partitioned in chunks."""
    last_block = F.col("blocks") - 1
    chunk_start = F.col("first")
    chunk_starts = F.explode(F.sequence(F.lit(0), last_block, F.lit(chunk_size)))
    chunks = lanes.filter(last_block >= 0).withColumn("first", chunk_starts)
    block = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, last_block))
    )
    num_partitions = lanes.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(num_partitions).withColumn("block", block)


def _ceil_divide(numerator: Column, denominator: Column) -> Column:
    return integer_divide(numerator + denominator - 1, denominator)
