"""Deterministic random values derived from a row key, a seed and a stream name.

``rand(seed)`` depends on the partitioning. A hash does not, so the output is identical at any
parallelism, and a retried task produces the same rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    expr,
    get,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from leanrows.functions.columns import ColumnOrName, col

_FRACTION_BITS = 52


class DeterministicRandom:
    """Hash-based random generator keyed by the ``identity`` columns. Each ``name`` is an independent stream."""

    def __init__(self, seed: int, *identity: ColumnOrName):
        self._seed = seed
        self._identity = [col(key_col) for key_col in identity]

    def unit(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        row_hash = xxhash64(xxhash64(lit(f"{self._seed}/{name}")), *self._identity)
        return (
            shiftrightunsigned(row_hash, 64 - _FRACTION_BITS) + 0.5
        ) * 2.0**-_FRACTION_BITS

    def uniform(self, name: str, low: float, high: float) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        return low + (high - low) * self.unit(name)

    def normal(self, name: str, mean: float = 0.0, std: float = 1.0) -> Column:
        """Sample from a normal distribution using the Box-Muller transform (1958)."""
        radius = sqrt(self.exponential(f"{name}/radius", 2.0))
        return mean + std * radius * cos(math.tau * self.unit(f"{name}/angle"))

    def exponential(self, name: str, mean: float) -> Column:
        """Sample from an exponential distribution with the given mean."""
        return -mean * log(self.unit(name))

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample a bigint uniformly from ``low`` to ``high``, inclusive."""
        return low + (self.unit(name) * (high - low + 1)).cast("bigint")

    def choice(self, name: str, values: Sequence[object]) -> Column:
        """Sample one of ``values`` with equal probability."""
        return get(lit(list(values)), (self.unit(name) * len(values)).cast("int"))

    def coin(self, name: str, probability: float = 0.5) -> Column:
        """Sample from a Bernoulli distribution: true with the given probability."""
        return self.unit(name) < probability


def timestamp_from_offset(
    offset_seconds: ColumnOrName, start: str = "2020-01-01 00:00:00"
) -> Column:
    """Return ``start`` plus ``offset_seconds`` as a ``timestamp_ntz``."""
    return lit(start).cast("timestamp_ntz") + col(offset_seconds) * expr(
        "INTERVAL 1 SECOND"
    )
