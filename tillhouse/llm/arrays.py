"""NumPy and Arrow helpers for the work inside a task."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive items starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ragged_range(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array without a copy, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``block_bytes`` of ``text``, plus one document."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = byte_buffer(batch["text"])
            starts = run_starts(offsets[:-1] // block_bytes)
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield batch.slice(start, end - start)


def byte_pair_mask(firsts: str, seconds: str) -> np.ndarray:
    """A 256 by 256 table that is true for each of the ASCII ``firsts`` before any of ``seconds``."""
    table = np.zeros((256, 256), bool)
    table[np.ix_(list(firsts.encode()), list(seconds.encode()))] = True
    return table


SPACE_AFTER_VISIBLE = byte_pair_mask(
    string.ascii_letters + string.digits + string.punctuation, " "
)


def split_texts(
    texts: pa.Array, between: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts between all neighbouring bytes that a table of ``byte_pairs`` marks.

    Returns the fragments, dictionary-encoded, and the offsets of each text's fragments among them.
    """
    data, offsets = byte_buffer(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = between.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    buffers = pa.py_buffer(cuts), pa.py_buffer(data)
    fragments = pa.LargeStringArray.from_buffers(len(cuts) - 1, *buffers)
    return fragments.dictionary_encode(), np.searchsorted(cuts, offsets)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """One row per vector; shorter vectors are padded with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=1)), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix
