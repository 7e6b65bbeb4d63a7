"""Web archives packaged as ZIP files: WARC members under ``archive/``, indexes under ``indexes/``.

Reading has three steps, each producing a DataFrame: list the package members, parse their index
entries, and read the records that the entries point to. Records are fetched by byte range, so a
large package can be read in parallel, and filtering the entries skips unneeded reads.

Executors open packages through ``pyarrow.fs``, so the packages must be on a mounted or remote file
system that it supports.
"""

import gzip
import json
import math
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import chain, groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.frames import (
    freeing_shuffles,
    join_summary,
    repartition_if_small,
    utf8_bytes,
)
from tillhouse.llm.memory import map_batches
from tillhouse.llm.warc_records import (
    Page,
    format_record,
    parse_records,
    payload_digest,
)
from tillhouse.llm.zip_directory import (
    STORED,
    resolve_filesystem,
    open_file,
    open_range,
    read_directory,
)
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import materialize, scratch_scope

_WARC_NAME = "data.warc.gz"
_GZIP_LEVEL = 3
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
_RECORD_SCHEMA = (
    "package string, record_id string, record_type string, page_id long, url string, date string,"
    "refers_to_record string, payload_digest string, payload_bytes long, payload binary"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    package_records: int = 100_000,
) -> DataFrame:
    """Write one record per page into new packages in ``folder``, and return their ``package`` paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the others as revisit records. Rows tied for that id are all
    responses, and null ids sort last. Null HTML becomes an empty payload, a null URL becomes
    ``urn:page:<id>``, and other columns are ignored. ``captured_at`` is in UTC.

    Each task attempt writes its own files. Only files from successful attempts are listed in the
    folder's ``manifest`` table, which ``list_packages`` reads.
    """
    spark = pages.sparkSession
    page = F.struct(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url")
    )
    payloads = pages.select(
        page.alias("page"), utf8_bytes(html_column).alias("payload")
    )
    payloads = repartition_if_small(payloads).withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    first_page = F.min(F.struct(F.isnull("page.id"), "page"))["page"].alias("first")
    large_payloads = payloads.where(F.length("payload") >= min_revisit_bytes)
    hash_counts = large_payloads.groupBy("content").agg(
        first_page, F.count("*").alias("copies")
    )
    original = F.when(~F.col("first.id").eqNullSafe(F.col("page.id")), F.col("first"))
    output_folder = Folder(spark, folder)
    output_folder.create()
    prefix = output_folder.path

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            path = f"{prefix}/{uuid.uuid4().hex}.zip"
            _write_package(
                path, chain([row], islice(rows, package_records - 1)), captured_at
            )
            yield (path,)

    with freeing_shuffles(spark), scratch_scope(spark):
        joined = payloads.join(
            materialize(hash_counts.where(F.col("copies") > 1)), "content", "left"
        )
        captures = joined.select("page", "payload", original.alias("original"))
        _map_rows(captures, write_partition, "package string").write.parquet(
            f"{prefix}/manifest"
        )
    return list_packages(spark, prefix)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` paths that ``write_packages`` committed in a folder."""
    return spark.read.schema("package string").parquet(f"{folder}/manifest")


def list_members(packages: DataFrame) -> DataFrame:
    """List each ``package``'s members (name, method, start, size) from its central directory."""

    def read_members(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            with _open_package(row["package"]) as package:
                yield from (
                    (row["package"], *member) for member in read_directory(package)
                )

    paths = repartition_if_small(packages.select("package").dropna().distinct())
    schema = "package string, name string, method int, start long, size long"
    return _map_rows(paths, read_members, schema)


def locate_records(packages: DataFrame) -> DataFrame:
    """Return each record's byte range in its package, with the ``url`` from the CDXJ index.

    A WARC member that is unindexed or ZIP-compressed does not support random access. It is
    returned as a single range with a null URL, so its records are still read.
    """

    def read_index_lines(indexes: Iterator[dict]) -> Iterator[tuple]:
        for index in indexes:
            with _open_package(index["package"]) as package:
                for line in _open_stream(package, index):
                    yield index["package"], line[line.find(b' {"') :].decode(
                        errors="replace"
                    )

    members = materialize(list_members(packages))
    indexes = repartition_if_small(
        members.where(F.col("name").rlike(r"\.cdxj?(\.gz)?$"))
    )
    fields = F.from_json(
        "line", "url string, filename string, offset string, length string"
    )
    parsed = _map_rows(
        indexes, read_index_lines, "package string, line string"
    ).withColumn("entry", fields)
    entries = parsed.select(
        "package",
        _file_name(F.col("entry.filename")).alias("file"),
        F.col("entry.offset").try_cast("long").alias("offset"),
        F.col("entry.length").try_cast("long").alias("length"),
        "entry.url",
    )
    range_keys = ["package", "file", "offset", "length"]
    entries = (
        entries.dropna(subset=range_keys)
        .dropDuplicates(range_keys)
        .withColumn("method", F.lit(STORED))
    )
    warcs = members.where(F.col("name").rlike(r"\.warc(\.gz)?$"))
    warcs = warcs.withColumn("file", _file_name(F.col("name")))
    ranges = warcs.join(entries, ["package", "file", "method"], "left").select(
        "package",
        "name",
        "method",
        (F.col("start") + F.coalesce("offset", F.lit(0))).alias("start"),
        F.coalesce("length", "size").alias("size"),
        "url",
    )
    return materialize(ranges)


def read_records(ranges: DataFrame, *, task_bytes: int = 64 << 20) -> DataFrame:
    """Read the records and their payloads from the byte ranges returned by ``locate_records``.

    Each task reads about ``task_bytes``, in blocks of adjacent records. ``payload_digest`` is
    computed from the bytes read. A corrupt package fails the job with its path in the error.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for path, package_rows in groupby(rows, lambda row: row["package"]):
            with _open_package(path) as package:
                for row in package_rows:
                    yield from (
                        (path, *record)
                        for record in parse_records(_open_stream(package, row))
                    )

    total_bytes = ranges.agg(F.sum("size")).first()[0] or 0
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total_bytes / task_bytes), parallelism)
    block_id = F.floor(F.col("start") / (total_bytes / num_partitions / 16 + 1))
    partitioned = ranges.drop("url").repartition(num_partitions, "package", block_id)
    return _map_rows(
        partitioned.sortWithinPartitions("package", "start"),
        read_partition,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Copy each response's ``payload_bytes`` and page id (as ``refers_to``) to its revisit records.

    ``payload`` is also copied if that column is present. These columns stay null for a revisit
    whose response is missing from ``records``.
    """
    records = materialize(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(["refers_to_record"])
    resolved = join_summary(
        revisits.drop(*payload_columns), responses, "refers_to_record", "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _write_package(path: str, captures: Iterator[dict], captured_at: datetime) -> None:
    """Write a ZIP with a stored WARC member of individually gzipped records and a sorted index."""
    file_system, fs_path = resolve_filesystem(path)
    index_lines = []
    offset = 0
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    with (
        file_system.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as file,
        zipfile.ZipFile(file, "w") as package,
    ):
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for capture in captures:
                page, payload = Page(**capture["page"]), capture["payload"]
                original = capture["original"] and Page(**capture["original"])
                digest, url = payload_digest(payload), page.target_uri
                record = format_record(page, payload, digest, captured_at, original)
                length = warc.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
                location = {"filename": _WARC_NAME, "offset": offset, "length": length}
                entry = json.dumps({"url": url, "digest": f"sha1:{digest}", **location})
                index_lines.append(f"{_to_surt_key(url)} {timestamp} {entry}\n")
                offset += length
        package.writestr("indexes/index.cdxj", "".join(sorted(index_lines)))


def _to_surt_key(url: str) -> str:
    """Convert a URL to a SURT key, reversing the host so that a site's pages sort together."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    try:
        with open_file(path) as package:
            yield package
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{path}: {error}") from error


def _open_stream(package: pa.NativeFile, byte_range: dict) -> BinaryIO:
    stream = open_range(
        package, byte_range["start"], byte_range["size"], byte_range["method"]
    )
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if byte_range["name"].endswith(".gz")
        else stream
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if len(buffer) == _BATCH_ROWS or buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return map_batches(df, process_partition, schema)
