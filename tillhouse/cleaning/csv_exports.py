"""Read CSV exports whose headers differ from file to file.

An export is a single CSV file with a header. A large export may instead be a ``file_name=<name>``
directory of chunks, each with its own header, which are read in path order. Each line is one
record.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.conditions import first_match
from tillhouse.functions.csv_lines import parse_header, split_fields
from tillhouse.functions.numbers import integer_divide
from tillhouse.functions.text import null_if_missing
from tillhouse.operators.columns import (
    conform_to_schema,
    normalize_headers,
    require_columns,
)
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.ranking import RANGE, SLOT, keep_first, rank_across_ranges
from tillhouse.schemas import FEED_COLUMNS
from tillhouse.sources.csv_files import MAX_ROWS_PER_FILE, read_csv
from tillhouse.sources.csv_records import (
    extract_partition_value,
    percent_decode,
    with_file_order,
)
from tillhouse.sources.scratch import materialize

_MIN_CHUNK_LINES = 10_000


@dataclass(frozen=True)
class ParsedExports:
    """Parsed data lines, split into valid ``rows`` and ``rejected`` lines with a reason."""

    rows: DataFrame
    rejected: DataFrame


def _export_name(url: Column) -> Column:
    file_name = F.substring_index(percent_decode(url), "/", -1)
    return F.coalesce(extract_partition_value(url, "file_name"), file_name)


def read_exports(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> ParsedExports:
    """Read every export under ``folder`` into the feed's string columns, matched by header name.

    Unknown columns are ignored and missing columns are null. ``row_no`` numbers valid lines within
    each export, and ``src_seq`` numbers them across all exports. Empty lines are skipped. By
    default, CR, LF and CRLF are all treated as line separators.
    """
    scan = spark.read.text(folder, lineSep=line_end, recursiveFileLookup=True)
    lines = with_file_order(scan).select(
        F.col("value").alias("line"), RANGE, SLOT, f"{RANGE}.*"
    )
    split_window = Window.partitionBy(RANGE).orderBy(SLOT)
    is_header = (F.col("file_block_start") == 0) & (
        F.row_number().over(split_window) == 1
    )
    rejection_rules = [
        (F.col("header_width").isNull(), "malformed_header"),
        (F.col("fields").isNull(), "bad_quoting"),
        (F.array_size("fields") != F.col("header_width"), "wrong_field_count"),
    ]
    is_valid = F.col("reason").isNull()
    values = (
        null_if_missing(F.get("fields", F.col("positions")[index])).alias(name)
        for index, name in enumerate(FEED_COLUMNS)
    )
    validated = materialize(
        lookup_join(
            lines,
            materialize_lookup(_parse_headers(lines)),
            "file_path",
            "inner",
            spread_by=RANGE,
        )
        .withColumn("is_header", is_header)
        .filter(~F.col("is_header") & (F.col("line") != ""))
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("reason", first_match(rejection_rules))
        .withColumn(SLOT, F.count_if(is_valid).over(split_window))
        .withColumn("line_text", F.when(~is_valid, F.col("line")))
        .select("file_name", RANGE, SLOT, "reason", "line_text", *values)
    )
    valid_rows = validated.filter(is_valid)
    numbered = rank_across_ranges(
        valid_rows, by=["file_name"], rank="row_no", overall="src_seq"
    )
    return ParsedExports(
        rows=numbered.select("src_seq", "file_name", "row_no", *FEED_COLUMNS),
        rejected=validated.filter(~is_valid).select("file_name", "reason", "line_text"),
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's export name, field count and feed column indexes (-1 if missing)."""
    first_splits = lines.filter(F.col("file_block_start") == 0).groupBy("file_path")
    headers = first_splits.agg(parse_header(F.min_by("line", SLOT)).alias("names"))
    positions = F.array(*(F.array_position("names", name) - 1 for name in FEED_COLUMNS))
    return headers.select(
        "file_path",
        _export_name(F.col("file_path")).alias("file_name"),
        F.array_size("names").alias("header_width"),
        positions.cast("array<int>").alias("positions"),
    )


def restore_exports(
    lines: DataFrame, folder: str, lines_per_chunk: int | None = None
) -> None:
    """Write archived lines (file_name, line_no, line_text) back out as CSV exports.

    Exports are split into chunks that each repeat the header, so large exports can be written in
    parallel.
    """
    if lines_per_chunk is None:
        lines_per_task = lines.count() // (
            4 * lines.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_chunk = min(max(lines_per_task, _MIN_CHUNK_LINES), MAX_ROWS_PER_FILE)
    headers = keep_first(lines, ["file_name"], ["line_no"]).select(
        "file_name",
        F.col("line_no").alias("header_no"),
        F.col("line_text").alias("header"),
    )
    chunk_id = integer_divide(F.col("line_no") - F.col("header_no"), lines_per_chunk)
    chunked = lookup_join(
        lines, materialize_lookup(headers), "file_name", spread_by="line_no"
    ).withColumn("piece", F.lpad(chunk_id.cast("string"), 19, "0"))
    chunk_headers = chunked.select(
        "file_name", "piece", "header_no", "header"
    ).distinct()
    (
        chunked.filter(F.col("line_no") != F.col("header_no"))
        .select("file_name", "piece", "line_no", "line_text")
        .union(chunk_headers)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "piece")
        .text(folder, lineSep="\n")
    )


def read_csv_by_name(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share one header into a declared schema, matching columns by name.

    The header may have any case, spacing and order. Files without a ``src_seq`` column are
    numbered in file order; any other missing column raises ``ValueError``.
    """
    raw = read_csv(spark, path, multiline=multiline, enforceSchema=False)
    df = normalize_headers(with_file_order(raw))
    require_columns(df, (name for name in schema.names if name != "src_seq"))
    if "src_seq" not in df.columns:
        df = rank_across_ranges(materialize(df), rank="src_seq")
    return conform_to_schema(df, schema)
