"""Remove text that occurs more than once in a corpus, using a distributed suffix array.

Sampled splitters range-partition the suffixes by their token prefix. Each bucket is sorted in one
task by multikey quicksort and compared with the suffixes on its two boundaries. See ``suffix_sort``
for why only a subset of suffixes is needed. Matches are verified byte for byte; hashes only guide
the search.

Boilerplate cannot overload a bucket. Records are deduplicated before the shuffle, and those whose
prefix is still skewed are expanded into single windows, which can be partitioned at any point.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import splitmix64, run_starts
from tillhouse.llm.frames import (
    DOCUMENT_KEY,
    concat_bytes,
    document_key,
    run_steps,
    shuffle_partitions,
    unpack,
    repartition_if_small,
    utf8_bytes,
)
from tillhouse.llm.memory import map_batches
from tillhouse.llm.suffix_sort import (
    SPAN_DTYPE,
    WindowLayout,
    iter_anchored_records,
    deduplicate_records,
    hash_prefixes,
    find_duplicate_spans,
    expand_to_windows,
    build_sort_keys,
)
from tillhouse.sources.scratch import materialize

# Caps the broadcast size. Above this limit, each range is hash-partitioned into several buckets.
MAX_SPLITTERS = 1 << 16

_SAMPLES_PER_BUCKET = 256
_MIN_SAMPLES_PER_BUCKET = 16
_BATCH_BYTES = 16 << 20


def find_repeated_spans(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 200,
    bucket_bytes: int = 40 << 20,
) -> DataFrame:
    """Add ``spans`` (the repeated byte ranges of each text) and ``kept`` (the remaining bytes).

    A byte is repeated if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at
    another position, in the same or any other text, overlapping or not. All occurrences are
    removed. ``spans`` holds the maximal ranges as zero-based ``start`` and ``end`` offsets. Each
    task sorts about ``bucket_bytes``.

    Null texts are treated as empty, and texts are never truncated. Duplicate rows count as repeated
    text. Ids may be null or non-unique. Existing ``spans`` or ``kept`` columns are overwritten.
    """
    with_spans = _with_repeated_spans(
        docs, id_column, text_column, WindowLayout(min_bytes), bucket_bytes
    )
    return unpack(
        with_spans.withColumn("kept", _remove_spans(F.col("spans"))), "spans", "kept"
    )


def remove_repeated_text(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 200,
    bucket_bytes: int = 40 << 20,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, preserving all rows and columns.

    Partially repeated characters are removed entirely, so texts stay valid UTF-8. Nulls are
    preserved.
    """
    with_spans = _with_repeated_spans(
        docs, id_column, text_column, WindowLayout(min_bytes), bucket_bytes
    )
    aligned_spans = F.transform(
        "spans",
        lambda span: F.struct(
            _character_boundary(span.start, -1).alias("start"),
            _character_boundary(span.end, 1).alias("end"),
        ),
    )
    row = F.col("row")
    text = F.when(
        row[text_column].isNotNull(), _remove_spans(aligned_spans).cast("string")
    )
    return unpack(with_spans.withColumn("row", row.withField(text_column, text)))


def _remove_spans(spans: Column) -> Column:
    """Return the ``text`` column with the given spans removed."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length("text")))
    return concat_bytes(
        F.zip_with(
            starts, ends, lambda start, end: F.substring("text", start + 1, end - start)
        )
    )


def _character_boundary(offset: Column, direction: int) -> Column:
    """Return the offset of the nearest UTF-8 character boundary in ``direction``."""

    def is_boundary(position: Column) -> Column:
        return ~F.substring("text", position + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    candidates = F.sequence(offset, F.greatest(offset + 3 * direction, F.lit(0)))
    return F.coalesce(F.get(F.filter(candidates, is_boundary), 0), offset)


def _with_repeated_spans(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    layout: WindowLayout,
    bucket_bytes: int,
) -> DataFrame:
    packed = docs.select(
        *document_key(id_column, text_column),
        utf8_bytes(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    texts = repartition_if_small(packed.drop("row"))
    spans = run_steps(
        docs.sparkSession,
        lambda: _merge_spans(_find_spans(texts, layout, bucket_bytes)),
    )
    joined = packed.drop("text").join(spans, DOCUMENT_KEY, "left")
    text = utf8_bytes(f"row.{text_column}").alias("text")
    return joined.select("row", text, F.coalesce("spans", F.array()).alias("spans"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted array of maximal ranges."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_run_ids = flagged.withColumn("run", F.count_if("opens").over(doc_window))
    merged = with_run_ids.groupBy(*DOCUMENT_KEY, "run").agg(
        F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merged.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("spans"))


def _find_spans(texts: DataFrame, layout: WindowLayout, bucket_bytes: int) -> DataFrame:
    """Return unordered, possibly overlapping spans that cover all repeated windows."""
    splitters, skewed_prefixes, buckets_per_range = _plan_buckets(
        texts, layout, bucket_bytes
    )
    num_buckets = (len(splitters) + 1) * buckets_per_range
    plan = texts.sparkSession.sparkContext.broadcast((splitters, skewed_prefixes))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundaries = build_sort_keys(plan.value[0], layout)
        for records, known_spans in _iter_suffix_batches(
            batches, layout, plan.value[1]
        ):
            bucket_ids = (
                np.searchsorted(boundaries, build_sort_keys(records, layout), "right")
                * buckets_per_range
            )
            if buckets_per_range > 1:
                prefix_length = (
                    layout.length if records["single"].any() else layout.lead
                )
                bucket_ids += (
                    hash_prefixes(records, layout, prefix_length) % buckets_per_range
                )
            yield _pack_by_bucket(records, bucket_ids, are_spans=False)
            yield _pack_by_bucket(
                known_spans, known_spans["key"] % num_buckets, are_spans=True
            )

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_buffer, bucket = bytearray(), None
        for batch in batches:
            for bucket, are_spans, payload in zip(*batch.to_pydict().values()):
                if are_spans:
                    yield _spans_to_record_batch(
                        np.frombuffer(zstandard.decompress(payload), SPAN_DTYPE)
                    )
                else:
                    record_buffer += zstandard.decompress(payload)
        if record_buffer:
            range_idx = bucket // buckets_per_range
            record_buffer += _get_boundary_suffixes(
                plan.value[0][max(range_idx - 1, 0) : range_idx + 1], record_buffer
            )
            yield _spans_to_record_batch(
                find_duplicate_spans(
                    np.frombuffer(record_buffer, layout.record), layout
                )
            )

    payloads = map_batches(
        texts, assign_buckets, "bucket int, are_spans boolean, parcel binary"
    )
    partitioned = payloads.repartitionById(num_buckets, "bucket")
    return map_batches(
        partitioned, sort_bucket, "key long, tag long, start long, end long"
    )


def _get_boundary_suffixes(splitters: np.ndarray, record_buffer: bytearray) -> bytes:
    """Return the splitters that a bucket must be compared with but does not already contain.

    Each splitter is an actual suffix, so equal windows on both sides of a boundary all equal the
    splitter. Comparing with it is equivalent to comparing with the whole neighbouring bucket.
    """
    id_fields = ["key", "tag", "anchor", "single"]
    existing_ids = np.frombuffer(record_buffer, splitters.dtype)[id_fields]
    is_needed = [
        s["single"] and not (existing_ids == splitter_id).any()
        for s, splitter_id in zip(splitters, splitters[id_fields])
    ]
    return splitters[np.array(is_needed, bool)].tobytes()


def _plan_buckets(
    texts: DataFrame, layout: WindowLayout, bucket_bytes: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the splitters, the hashes of skewed prefixes, and the number of buckets per range."""
    sample_interval = max(
        bucket_bytes // layout.record.itemsize // _SAMPLES_PER_BUCKET, 1
    )
    sample = _sample_suffixes(texts, layout, np.array([], np.int64), sample_interval)
    sample_size = sample.count()
    samples_per_partition = sample_size // shuffle_partitions(texts.sparkSession)
    samples_per_bucket = min(
        _SAMPLES_PER_BUCKET, max(samples_per_partition, _MIN_SAMPLES_PER_BUCKET)
    )

    frequent_prefixes = (
        sample.groupBy("lead").count().filter(F.col("count") > _SAMPLES_PER_BUCKET // 2)
    )
    top_prefixes = frequent_prefixes.orderBy(F.desc("count")).take(MAX_SPLITTERS)
    skewed_prefixes = np.array([row.lead for row in top_prefixes], np.int64)
    if len(skewed_prefixes):
        sample = _sample_suffixes(texts, layout, skewed_prefixes, sample_interval)
        sample_size = sample.count()

    buckets_per_range = max(
        math.ceil(sample_size / samples_per_bucket / MAX_SPLITTERS), 1
    )
    step = samples_per_bucket * buckets_per_range
    # Row numbers restart in each partition, so keep partitions large relative to the step.
    partitioned = sample.repartitionByRange(sample_size // (64 * step) + 1, "order")
    row_number = F.monotonically_increasing_id() % 2**33
    numbered = partitioned.sortWithinPartitions("order").withColumn(
        "number", row_number
    )
    splitter_rows = (
        numbered.filter(F.col("number") % step == step // 2).select("record").collect()
    )
    splitters = np.frombuffer(
        b"".join(row.record for row in splitter_rows), layout.record
    )
    _, unique_indices = np.unique(build_sort_keys(splitters, layout), return_index=True)
    return splitters[unique_indices], skewed_prefixes, buckets_per_range


def _sample_suffixes(
    texts: DataFrame,
    layout: WindowLayout,
    skewed_prefixes: np.ndarray,
    sample_interval: int,
) -> DataFrame:
    """Sample about one in ``sample_interval`` of the records that would be shuffled."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, _ in _iter_suffix_batches(batches, layout, skewed_prefixes):
            hashes = splitmix64((records["key"] + records["tag"]).astype(np.uint64))
            hashes = splitmix64(hashes + records["anchor"].astype(np.uint64))
            sampled = records[hashes % np.uint64(sample_interval) == 0]
            yield pa.record_batch(
                {
                    "lead": hash_prefixes(sampled, layout, layout.lead),
                    "order": pa.array(
                        build_sort_keys(sampled, layout).tolist(), pa.binary()
                    ),
                    "record": pa.array(
                        [record.tobytes() for record in sampled], pa.binary()
                    ),
                }
            )

    return materialize(
        map_batches(texts, sample_batches, "lead long, order binary, record binary")
    )


def _iter_suffix_batches(
    batches: Iterable[pa.RecordBatch], layout: WindowLayout, skewed_prefixes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of records to sort, each with the spans already known to be repeated."""
    chunks = (
        records for batch in batches for records in iter_anchored_records(batch, layout)
    )
    batch_size = max(_BATCH_BYTES // layout.record.itemsize // (layout.reach + 1), 1)
    for records in _coalesce_batches(chunks):
        records, known_spans = deduplicate_records(records, layout)
        is_skewed = np.isin(
            hash_prefixes(records, layout, layout.lead), skewed_prefixes
        )
        yield records[~is_skewed], known_spans
        records = records[is_skewed]
        for start in range(0, len(records), batch_size):
            window_records = expand_to_windows(
                records[start : start + batch_size], layout
            )
            yield deduplicate_records(window_records, layout)


def _coalesce_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            batch = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffer:
        yield np.concatenate(buffer)


def _pack_by_bucket(
    items: np.ndarray, buckets: np.ndarray, are_spans: bool
) -> pa.RecordBatch:
    """Pack items into one compressed row per bucket, shuffling far less than one row per item."""
    order = np.argsort(buckets, kind="stable")
    bucket_starts = run_starts(buckets[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(items[indices].tobytes())
        for indices in np.split(order, bucket_starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].astype(np.int32),
            "are_spans": np.full(len(bucket_starts), are_spans),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _spans_to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names}
    )
