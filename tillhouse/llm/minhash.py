"""Weighted word shingles, their ProbMinHash signatures, and their exact similarity.

The similarity is probability Jaccard (Moulton and Jiang, 2018), which reduces to standard Jaccard
when no shingle repeats within a text. It equals the per-slot collision probability of two
ProbMinHash signatures (Ertl, 2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import splitmix64, sizes_to_offsets, ragged_range

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_ROUNDING_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3
_SHINGLES_PER_BATCH = 2048


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts, as one slice of sorted hashes and weights per text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def of(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        span = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return self.hashes[span], self.weights[span]


def weighted_shingles(texts: pa.Array, ngram_size: int) -> Shingles:
    """Build weighted shingles of ``ngram_size`` lowercase, whitespace-delimited words.

    Each shingle has weight ``1 + ln(occurrences)``, so a frequently repeated line cannot dominate a
    text. A text shorter than ``ngram_size`` yields one shingle, or none if it has no words.
    """
    # Arrow splits trailing whitespace differently depending on the bytes that follow the text.
    tokens = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.utf8_lower(texts.fill_null("")))
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
    )
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad between texts so that shingles do not cross text boundaries.
    starts = sizes_to_offsets(word_counts + ngram_size)
    padded = np.zeros(starts[-1] + ngram_size, np.uint64)
    padded[ragged_range(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(ngram_size):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_RATIO + padded[shift : shift + len(rolling_hashes)]
        )

    sizes = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    segments = (
        rolling_hashes[start : start + size] for start, size in zip(starts, sizes)
    )
    hashes, occurrences = zip(
        *(np.unique(segment, return_counts=True) for segment in segments)
    )
    offsets = sizes_to_offsets(np.array([len(segment) for segment in hashes]))
    return Shingles(
        np.concatenate(hashes), 1 + np.log(np.concatenate(occurrences)), offsets
    )


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature per text, storing each slot's earliest-arriving shingle.

    Each shingle is a Poisson process, seeded by its hash with a rate equal to its weight, whose
    arrivals are assigned to random slots. It stops once its arrival time passes the maximum over
    its text's slots, which takes about ``shingles + num_slots * ln(num_slots)`` arrivals per text.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_slots, np.inf)
    signatures = np.zeros(num_texts * num_slots, np.uint64)
    seeds = splitmix64(shingles.hashes)
    weights = shingles.weights
    text_ids = shingles.owners()
    last_times, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        counters = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        num_draws += len(counters)
        bits = splitmix64(seeds + counters[:, None] * _GOLDEN_RATIO)
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2.0**40
        times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        slots = text_ids * num_slots + (
            (bits & np.uint64(2**24 - 1)).view(np.int64) * num_slots >> 24
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_earliest = times == min_times[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(seeds, is_earliest.shape)[
            is_earliest
        ]

        is_active = (
            times[-1] < min_times.reshape(num_texts, num_slots).max(axis=1)[text_ids]
        )
        seeds = seeds[is_active]
        weights = weights[is_active]
        text_ids = text_ids[is_active]
        last_times = times[-1][is_active]
    return signatures.reshape(num_texts, num_slots)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each to a 64-bit key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for slot in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = splitmix64(keys * _GOLDEN_RATIO + slot)
    return keys.view(np.int64)


def probability_jaccard(shingles: Shingles, text_id_x: int, text_id_y: int) -> float:
    """Return the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles ``i``."""
    (hashes_x, weights_x), (hashes_y, weights_y) = shingles.of(text_id_x), shingles.of(
        text_id_y
    )
    _, idx_x, idx_y = np.intersect1d(
        hashes_x, hashes_y, assume_unique=True, return_indices=True
    )
    # Sort by weight ratio so that the maximum is the y term up to i and the x term after it.
    order = np.argsort(weights_x[idx_x] / weights_y[idx_y])
    x = weights_x[idx_x[order]]
    y = weights_y[idx_y[order]]
    x_suffix_sum = weights_x.sum() - np.cumsum(x)
    y_prefix_sum = weights_y.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def merge_similar(
    shingles: Shingles, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Assign each text the smallest label reachable through equal labels or similar texts.

    If shared shingles make up fractions ``a`` and ``b`` of two texts' weights, their similarity is
    at most ``ab / (a + b - ab)``. Only pairs that pass this bound and are not yet connected are
    compared exactly, so a group of duplicates takes about one exact comparison per text.
    """
    overlap = _shared_weight(shingles)
    product = overlap * overlap.T
    is_candidate = product > (threshold - _BOUND_TOLERANCE) * (
        overlap + overlap.T - product
    )
    labels = labels.copy()
    for i in range(1, len(labels)):
        candidates = np.flatnonzero(is_candidate[i, :i])
        while len(candidates := candidates[labels[candidates] != labels[i]]):
            if (
                probability_jaccard(shingles, i, candidates[0])
                >= threshold - _ROUNDING_TOLERANCE
            ):
                low, high = sorted((labels[i], labels[candidates[0]]))
                labels[labels == high] = low
            candidates = candidates[1:]
    return labels


def _shared_weight(shingles: Shingles) -> np.ndarray:
    """Return a matrix of the fraction of text ``i``'s weight shared with each other text ``j``."""
    num_texts = len(shingles.offsets) - 1
    text_ids = shingles.owners()
    normalized_weights = (
        shingles.weights / np.bincount(text_ids, shingles.weights)[text_ids]
    )
    order = np.argsort(shingles.hashes)
    is_duplicate = np.diff(shingles.hashes[order]) == 0
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    order = order[is_shared]
    columns = np.cumsum(np.append(True, ~is_duplicate)[is_shared]) - 1

    overlap = np.zeros((num_texts, num_texts), np.float32)
    num_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, num_columns, _SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        dense = np.zeros(
            (num_texts, min(_SHINGLES_PER_BATCH, num_columns - start)), np.float32
        )
        dense[text_ids[order[batch]], columns[batch] - start] = normalized_weights[
            order[batch]
        ]
        overlap += dense @ np.sign(dense).T
    return overlap
