"""Read CSV files as numbered raw records, regardless of file size or malformed lines.

Spark's built-in reader processes each multiline file in a single task. This module always reads
files in splits, and uses lines with an odd number of quotes to find multiline record boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import ColumnOrName
from tillhouse.functions.numbers import integer_divide
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import split_candidate_matches
from tillhouse.operators.ranking import RANGE, SLOT, rank_across_ranges, rank_rows
from tillhouse.sources.scratch import COMPACT_CODEC, materialize

# A quoted value spanning more lines is treated as malformed, and its lines as separate records.
MAX_RECORD_LINES = 10_000

# Number of lines per block when numbering records.
_BLOCK_LINES = 8192
_BLOCK_KEYS = ("file_path", "_block")


def with_file_order(scan: DataFrame) -> DataFrame:
    """Add each row's file split as ``RANGE`` and its order within that split as ``SLOT``."""
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return scan.select(
        "*", file_split.alias(RANGE), F.monotonically_increasing_id().alias(SLOT)
    )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded file URL or partition directory name."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def extract_partition_value(url: Column, name: str) -> Column:
    """Extract the value of the innermost ``name=value`` partition in a file URL, or null if absent."""
    value = F.regexp_extract(percent_decode(url), f"^.*/{name}=([^/]+)/", 1)
    return percent_decode(F.nullif(value, F.lit("")))


def read_records(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Read each raw ``record`` with its ``file_path`` and starting ``line_no``, skipping headers.

    Lines end in LF or CRLF, and empty lines are skipped. With ``multiline``, quoted values may
    contain line breaks, but an unbalanced quote also corrupts the lines up to the next one.
    """
    scan = with_file_order(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    )
    quote_parity = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2
    lines = scan.select(
        F.col("value").alias("record"),
        quote_parity.alias("flips"),
        f"{RANGE}.file_path",
        RANGE,
        SLOT,
    )
    lines = rank_across_ranges(
        materialize(lines, COMPACT_CODEC), by=["file_path"], rank="line_no"
    )
    records = _join_continued_lines(lines) if multiline else lines
    records = records.filter((F.col("line_no") > 1) & ~F.col("record").isin("", "\r"))
    record_text = F.regexp_replace("record", r"\r\z", "").alias("record")
    return records.select("file_path", "line_no", record_text)


def _join_continued_lines(lines: DataFrame) -> DataFrame:
    """Merge the lines from each opening quote through its closing quote into a single record."""
    line_keys = ["file_path", "line_no"]
    boundaries = materialize(lines.filter(F.col("flips") == 1).select(*line_keys))
    if boundaries.isEmpty():
        return lines
    first_line = F.col("first_line")
    last_line = F.col("last_line")
    multiline_lookup = materialize(
        rank_rows(boundaries, ["line_no"], by=["file_path"])
        .groupBy("file_path", integer_divide(F.col("rank") + 1, 2))
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .filter((last_line - first_line + 1).between(2, MAX_RECORD_LINES))
        .select(
            "file_path",
            first_line,
            F.explode(F.sequence(first_line, last_line)).alias("line_no"),
        )
    )
    candidates, single_line_records = split_candidate_matches(
        lines.select(*line_keys, "record"), multiline_lookup, line_keys
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "record")))
    merged_records = (
        candidates.join(multiline_lookup, line_keys, "left")
        .groupBy("file_path", F.coalesce(first_line, "line_no"))
        .agg(F.array_join(sorted_lines["record"], "\n"))
    )
    return single_line_records.union(merged_records)


def number_records(
    records: DataFrame, by: Sequence[ColumnOrName], rank: str, overall: str
) -> DataFrame:
    """Number ``read_records`` output in file and line order, like ``rank_rows`` but without a sort.

    ``by`` contains ``file_path`` or aliased expressions derived from it, which are evaluated once
    per block of lines and added to its records. Blocks with consecutive line numbers are numbered
    directly; only blocks with gaps need a shuffle. The result is backed by materialized data.
    """
    line_no = F.col("line_no")
    materialized = materialize(records, COMPACT_CODEC)
    with_block_ids = materialized.withColumn(
        "_block", integer_divide(line_no, _BLOCK_LINES)
    )
    blocks = materialize(
        with_block_ids.groupBy(*_BLOCK_KEYS).agg(
            F.struct(*by).alias("_group"),
            F.count("*").alias("_records"),
            F.min(line_no).alias("_first_line"),
            (F.max(line_no) - F.min(line_no) >= F.count("*")).alias("_has_gaps"),
        )
    )
    blocks_with_gaps = blocks.filter("_has_gaps")
    gap_candidates, contiguous_records = split_candidate_matches(
        with_block_ids, blocks_with_gaps, _BLOCK_KEYS
    )
    with_positions = contiguous_records.withColumn(SLOT, F.lit(None))
    if not blocks_with_gaps.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(*_BLOCK_KEYS).orderBy(line_no)
        )
        with_positions = with_positions.unionByName(
            gap_candidates.withColumn(SLOT, row_number)
        )

    with_offsets = lookup_join(
        with_positions,
        _compute_block_offsets(blocks),
        _BLOCK_KEYS,
        "inner",
        spread_by="line_no",
    )
    position = F.coalesce(SLOT, line_no - F.col("_first_line") + 1)
    new_columns = {
        name: F.col("_group")[name] for name in blocks.select("_group.*").columns
    }
    new_columns |= {
        rank: F.col("_before_in_group") + position,
        overall: F.col("_before") + position,
    }
    return with_offsets.withColumns(new_columns).select(
        *dict.fromkeys([*materialized.columns, *new_columns])
    )


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Count the records preceding each block, both globally and within its group."""
    with_order_keys = blocks.withColumns(
        {RANGE: F.struct("_group", "file_path"), SLOT: F.col("_block")}
    )
    running_totals = rank_across_ranges(
        with_order_keys, running={"_so_far": "_records"}
    )
    global_offset = F.col("_so_far") - F.col("_records")
    group_offset = global_offset - F.min(global_offset).over(
        Window.partitionBy("_group")
    )
    offsets = global_offset.alias("_before"), group_offset.alias("_before_in_group")
    return materialize(
        running_totals.select(*_BLOCK_KEYS, "_group", "_first_line", *offsets)
    )
