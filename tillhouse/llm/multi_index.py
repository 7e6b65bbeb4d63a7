"""The inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own k-means codebook, and a cell is a pair of codewords, so two small
codebooks define a fine grid. The distance from a vector to a cell is the sum of the distances for
both halves, so the multi-sequence algorithm can list the nearest cells without a full scan.
"""

import numpy as np

Codebooks = tuple[np.ndarray, np.ndarray]

_KMEANS_ITERATIONS = 12
_CALIBRATION_PAIRS = 2048
_ROWS_PER_BATCH = 2048


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length, avoiding overflow and underflow on extreme values."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codebooks(sample: np.ndarray, num_codewords: int) -> Codebooks:
    """Fit an independent k-means codebook for each half of the vector dimensions."""
    first_half, second_half = np.array_split(sample, 2, axis=1)
    return _kmeans(first_half, num_codewords), _kmeans(second_half, num_codewords)


def nearest_cells(
    vectors: np.ndarray, codebooks: Codebooks, num_probes: int
) -> np.ndarray:
    """Return each vector's ``num_probes`` nearest cells in order. It is indexed in the first."""
    return np.vstack(
        [
            _multi_sequence(batch, codebooks, num_probes)
            for batch in _split_into_batches(vectors)
        ]
    )


def cells_for_recall(
    sample: np.ndarray, codebooks: Codebooks, threshold: float, target_recall: float
) -> int:
    """Estimate how many cells to probe per vector to reach ``target_recall`` on worst-case pairs.

    Worst-case pairs have a similarity of exactly ``threshold``. They are generated by rotating each
    sample vector towards another, so that they differ in the directions in which the data varies.
    A pair is found if either vector probes the other's cell.
    """
    num_cells = len(codebooks[0]) * len(codebooks[1])
    if num_cells == 1 or sample.shape[1] == 1:
        return num_cells
    sample = sample[:_CALIBRATION_PAIRS]
    targets = np.roll(sample, 1, axis=0) + np.random.default_rng(0).normal(
        0, 1e-6, sample.shape
    )
    orthogonal = l2_normalize(
        targets - sample * np.sum(targets * sample, axis=1, keepdims=True)
    )
    rotated = threshold * sample + np.sqrt(1 - threshold**2) * orthogonal

    num_probes = 1
    while num_probes < num_cells:
        num_probes = min(4 * num_probes, num_cells)
        sample_cells, rotated_cells = (
            nearest_cells(vectors, codebooks, num_probes)
            for vectors in (sample, rotated)
        )
        hits = (sample_cells == rotated_cells[:, :1]) | (
            rotated_cells == sample_cells[:, :1]
        )
        recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall[-1] >= target_recall:
            return int(np.argmax(recall >= target_recall)) + 1
    return num_cells


def _multi_sequence(
    vectors: np.ndarray, codebooks: Codebooks, num_probes: int
) -> np.ndarray:
    """Traverse each vector's grid of cells nearest first, with both axes sorted by distance.

    The visited cells form a prefix of each row, so the next cell is the nearest among the rows'
    first unvisited cells.
    """
    halves = np.array_split(vectors, 2, axis=1)
    row_dists, column_dists = (
        _distances(half, codebook) for half, codebook in zip(halves, codebooks)
    )
    row_codes = np.argsort(row_dists, axis=1)[:, :num_probes]
    column_codes = np.argsort(column_dists, axis=1)
    row_dists = np.take_along_axis(row_dists, row_codes, axis=1)
    column_dists = np.pad(
        np.sort(column_dists, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
    )

    vector_idx = np.arange(len(vectors))
    visited = np.zeros(row_dists.shape, np.int64)
    frontier = row_dists + column_dists[:, :1]
    cells = np.empty((len(vectors), num_probes), np.int32)
    for step in range(num_probes):
        row = frontier.argmin(axis=1)
        column = visited[vector_idx, row]
        cells[:, step] = (
            row_codes[vector_idx, row] * len(codebooks[1])
            + column_codes[vector_idx, column]
        )
        visited[vector_idx, row] += 1
        frontier[vector_idx, row] = (
            row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
        )
    return cells


def _distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to all codewords, omitting each vector's constant norm term."""
    return np.sum(codebook**2, axis=1) - 2 * vectors @ codebook.T


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))


def _kmeans(sample: np.ndarray, num_codewords: int) -> np.ndarray:
    codebook = np.random.default_rng(0).choice(sample, num_codewords, replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        codes = np.concatenate(
            [
                _distances(batch, codebook).argmin(axis=1)
                for batch in _split_into_batches(sample)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(codes, minlength=num_codewords)[:, None]
        np.add.at(sums, codes, sample)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook
