"""Deterministic, hash-based random sampling.

Each value is a hash of a seed and the row key. Unlike ``rand``, it does not depend on row order or
partitioning, so results are reproducible across reruns and task retries after executor loss.
Each sampling function uses its own salt, which keeps their outputs independent.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.bands import band
from tillhouse.functions.conditions import ColumnOrName

DEFAULT_SEED = 42


def _hash(salt: str, key: ColumnOrName, seed: int) -> Column:
    return F.xxhash64(key, F.lit(f"{salt}:{seed}"))


def _hash_to_unit_interval(salt: str, key: ColumnOrName, seed: int) -> Column:
    return F.shiftrightunsigned(_hash(salt, key, seed), 11) / float(2**53)


def uniform_random(key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1), suitable for ordering distinct keys randomly."""
    return _hash_to_unit_interval("lottery", key, seed)


def uniform_index(
    key: ColumnOrName, num_choices: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer from 1 to ``num_choices``, inclusive."""
    return F.pmod(_hash("uniform", key, seed), F.lit(num_choices)) + 1


def weighted_choice(
    key: ColumnOrName, weights: Mapping[object, float], seed: int = DEFAULT_SEED
) -> Column:
    """Sample a key from ``weights`` with probability proportional to its weight."""
    *boundaries, total_weight = accumulate(weights.values())
    return band(
        _hash_to_unit_interval("weighted", key, seed) * total_weight,
        boundaries,
        list(weights),
    )
