"""A sparse suffix array that finds every duplicate substring of a given length.

Each *window* (a substring of that length) has an *anchor*: its minimizer, the position whose bytes
have the lowest hash. The anchor depends only on the window's content, so identical windows have
the same anchor offset and only suffixes starting at an anchor need sorting. Adjacent windows
usually share an anchor, so one *record* represents a whole run of them. It stores the suffix up to
the end of its last window, plus the bytes its windows cover before the anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import byte_buffer, splitmix64, ragged_range, run_starts

SPAN_DTYPE = np.dtype([("key", "i8"), ("tag", "i8"), ("start", "i8"), ("end", "i8")])

_TOKEN_BYTES = 8
_LEADING_TOKENS = 4
_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class WindowLayout:
    """The record layout for windows of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 0 < self.length < 2**15:
            raise ValueError("the length of a repeat must be from 1 to 32,767 bytes")

    @property
    def lead(self) -> int:
        """The number of bytes, starting at the anchor, that every window of a record contains."""
        return min(_LEADING_TOKENS * _TOKEN_BYTES, (self.length + 1) // 2)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.length - self.lead

    @property
    def record(self) -> np.dtype:
        """The record dtype. Windows start ``nearest`` to ``farthest`` bytes before ``anchor``.

        ``context`` has the anchor at index ``reach`` and is zeroed outside the windows. ``single``
        marks one window of an expanded record, anchored at its own start.
        """
        header = [("key", "i8"), ("tag", "u4"), ("anchor", "i4"), ("single", "?")]
        context = ("context", "u1", (self.reach + self.length,))
        return np.dtype([*header, ("nearest", "i2"), ("farthest", "i2"), context])


def iter_anchored_records(
    batch: pa.RecordBatch, layout: WindowLayout
) -> Iterator[np.ndarray]:
    """Yield arrays of records that cover every window of each ``text`` exactly once."""
    data, offsets = byte_buffer(batch["text"])
    keys = batch["key"].to_numpy()
    tags = batch["tag"].to_numpy()
    length, reach = layout.length, layout.reach
    context_offsets = np.arange(reach + length, dtype=np.int32) - reach
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        chunk = data[base : base + _WINDOWS_PER_BATCH + length - 1]
        low, high = np.searchsorted(
            offsets[:-1], [base, base + _WINDOWS_PER_BATCH], "right"
        )
        first_starts = np.maximum(offsets[low - 1 : high] - base, 0)
        last_starts = np.minimum(offsets[low : high + 1] - base, len(chunk)) - length
        starts = ragged_range(
            first_starts, np.maximum(last_starts - first_starts + 1, 0)
        )
        if not len(starts):
            continue
        anchors = _find_anchors(chunk, layout)[starts]
        runs = run_starts(anchors)
        anchors = anchors[runs]
        doc_indices = np.searchsorted(offsets, base + anchors, "right") - 1

        records = np.zeros(len(runs), layout.record)
        records["key"], records["tag"] = keys[doc_indices], tags[doc_indices]
        records["anchor"] = base + anchors - offsets[doc_indices]
        records["farthest"] = anchors - starts[runs]
        records["nearest"] = anchors - starts[np.append(runs[1:], len(starts)) - 1]
        window_mask = context_offsets >= -records["farthest"][:, None]
        window_mask &= context_offsets < length - records["nearest"][:, None]
        contexts = sliding_window_view(np.pad(chunk, (reach, length)), reach + length)
        records["context"] = contexts[anchors] * window_mask
        yield records


def _find_anchors(chunk: np.ndarray, layout: WindowLayout) -> np.ndarray:
    """Return the position of each window's minimum-hash token, taking the leftmost on ties."""
    padded = np.append(chunk, np.zeros(_TOKEN_BYTES, np.uint8))
    tokens = np.ndarray(len(chunk), "<u8", padded, strides=(1,))
    excess_bits = np.uint64(8 * max(_TOKEN_BYTES - layout.lead, 0))
    minimizers = splitmix64(~tokens << excess_bits) & ~_POSITION_MASK
    minimizers |= np.arange(len(chunk), dtype=np.uint64)
    width = 1
    while step := min(width, layout.reach + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    return (minimizers & _POSITION_MASK).view(np.int64)


def expand_to_windows(records: np.ndarray, layout: WindowLayout) -> np.ndarray:
    """Expand records into one record per window, each anchored at the start of its window."""
    window_counts = records["farthest"].astype(np.int64) - records["nearest"] + 1
    record_indices = np.repeat(np.arange(len(records)), window_counts)
    offsets = ragged_range(records["nearest"], window_counts)
    expanded = np.zeros(len(record_indices), layout.record)
    expanded["key"], expanded["tag"] = (
        records["key"][record_indices],
        records["tag"][record_indices],
    )
    expanded["anchor"], expanded["single"] = (
        records["anchor"][record_indices] - offsets,
        True,
    )
    windows = sliding_window_view(records["context"], layout.length, axis=1)
    expanded["context"][:, layout.reach :] = windows[
        record_indices, layout.reach - offsets
    ]
    return expanded


def deduplicate_records(
    records: np.ndarray, layout: WindowLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records deduplicated by content, and the spans of all that have a duplicate."""
    content = np.ascontiguousarray(
        _as_bytes(records)[:, records.dtype.fields["nearest"][1] :]
    )
    buffers = [None, pa.py_buffer(content)]
    values = pa.Array.from_buffers(pa.binary(content.shape[1]), len(content), buffers)
    codes = values.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    dups = records[counts[codes] > 1]
    return records[first_indices], _windows_to_spans(
        dups, dups["nearest"], dups["farthest"], layout
    )


def build_sort_keys(records: np.ndarray, layout: WindowLayout) -> np.ndarray:
    """Build binary sort keys that order suffixes across buckets.

    Records are keyed on their leading tokens only, so those that may share a window stay together.
    Single-window keys also include the remaining bytes and then the window's location, so any
    number of identical windows can be split across buckets.
    """
    location = _as_bytes(records)[:, : records.dtype.fields["single"][1]]
    keys = np.hstack([records["context"][:, layout.reach :], location])
    keys[~records["single"], layout.lead :] = 0
    return keys.view(f"S{keys.shape[1]}").ravel()


def hash_prefixes(records: np.ndarray, layout: WindowLayout, size: int) -> np.ndarray:
    """Hash the first ``size`` bytes of each suffix."""
    hashes = np.zeros(len(records), np.uint64)
    for token in _pack_tokens(
        records["context"][:, layout.reach : layout.reach + size]
    ).T:
        hashes = splitmix64(hashes ^ token)
    return hashes.view(np.int64)


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways on one token of a pivot row, and rows equal to the pivot
    advance to the next token. Each step is vectorised across all unsorted partitions.
    """
    order = np.arange(len(tokens))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(tokens)], [0]])
    while (unsorted := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = ragged_range(starts, sizes)
        rows = order[positions]
        pivots = np.repeat(tokens[order[starts + rng.integers(sizes)], depths], sizes)
        keys = tokens[rows, np.repeat(depths, sizes)]
        partition_ids = np.repeat(3 * np.arange(len(sizes)), sizes)
        partition_ids += keys >= pivots
        partition_ids += keys > pivots
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def find_duplicate_spans(records: np.ndarray, layout: WindowLayout) -> np.ndarray:
    """Return the spans covered by windows that occur in at least two of the records.

    Two windows starting ``offset`` bytes before their anchors are equal if their suffixes share a
    prefix of ``length - offset`` bytes and the ``offset`` bytes preceding the anchors match. In
    forward and backward sort order respectively, each condition splits the records into runs.
    """
    order, forward_lcp = _sort_with_lcp(records["context"][:, layout.reach :])
    is_candidate = np.maximum(forward_lcp, np.roll(forward_lcp, -1)) >= layout.lead
    records = records[order[is_candidate]]
    forward_lcp = forward_lcp[is_candidate]
    order, backward_lcp = _sort_with_lcp(records["context"][:, : layout.reach][:, ::-1])
    backward_rank = np.argsort(order)

    low = records["nearest"].copy()
    high = records["farthest"].copy()
    nearest = np.full(len(records), layout.reach)
    farthest = np.full(len(records), -1)
    for offset in range(layout.reach + 1):
        record_indices = np.flatnonzero((low <= offset) & (offset <= high))
        forward_run = np.cumsum(forward_lcp < layout.length - offset)[record_indices]
        backward_run = np.cumsum(backward_lcp < offset)[backward_rank[record_indices]]
        window_keys = forward_run << 32 | backward_run
        _, codes, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        dups = record_indices[counts[codes] > 1]
        nearest[dups], farthest[dups] = np.minimum(nearest[dups], offset), offset
    has_match = farthest >= 0
    return _windows_to_spans(
        records[has_match], nearest[has_match], farthest[has_match], layout
    )


def _sort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of equal-length strings."""
    order = multikey_quicksort(_pack_tokens(strings))
    sorted_strings = strings[order]
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(sorted_strings[1:], sorted_strings[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def _pack_tokens(strings: np.ndarray) -> np.ndarray:
    """Pack each row of bytes into 64-bit integers, preserving sort order."""
    padded = np.zeros((len(strings), strings.shape[1] // _TOKEN_BYTES + 1), ">u8")
    padded.view(np.uint8)[:, : strings.shape[1]] = strings
    return padded.astype(np.uint64)


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def _windows_to_spans(
    records: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, layout: WindowLayout
) -> np.ndarray:
    """Convert window ranges to spans, merging overlapping or adjacent spans within a document."""
    spans = np.zeros(len(records), SPAN_DTYPE)
    spans["key"], spans["tag"] = records["key"], records["tag"]
    spans["start"] = records["anchor"] - farthest
    spans["end"] = records["anchor"] - nearest + layout.length
    if len(spans) < 2:
        return spans
    spans = spans[np.lexsort((spans["start"], spans["tag"], spans["key"]))]
    curr, prev = spans[1:], spans[:-1]
    is_disjoint = (curr[["key", "tag"]] != prev[["key", "tag"]]) | (
        curr["start"] > prev["end"]
    )
    group_starts = np.flatnonzero(np.append(True, is_disjoint))
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged
