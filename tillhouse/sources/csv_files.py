"""Read and write CSV files with a header row, preserving field values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Files with multiline values are not splittable, so limit their size.
MAX_ROWS_PER_FILE = 1_000_000

# Compression codec for large outputs. Gzip is not splittable either, but file size is bounded.
GZIP = "gzip"

# Quotes are escaped by doubling, so backslashes are literal. Nulls and empty strings are empty fields.
_CSV_OPTIONS = {"header": True, "escape": '"'}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write CSV with headers to a new directory, preserving whitespace. Uncompressed by default."""
    df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path, compression=compression)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    *,
    multiline: bool = False,
    **options: object,
) -> DataFrame:
    """Read CSV with headers, applying ``schema`` by position or defaulting to string columns.

    With ``multiline``, quoted values may contain line breaks, but each file is read by one task, so
    it is intended for the size-limited files from ``write_csv``. Malformed records fail the job
    instead of losing data, unless ``options`` overrides the parser ``mode``.
    """
    read_options = {
        **_CSV_OPTIONS,
        "multiLine": multiline,
        "mode": "FAILFAST",
        **options,
    }
    return spark.read.options(**read_options).csv(path, schema=schema)
