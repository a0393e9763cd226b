"""Reproducible randomness as column expressions.

``rand()`` and ``randomSplit`` depend on how rows are laid out in
partitions, so a rerun on a different cluster gives different draws.  These
helpers derive every draw from a hash of a seed and the row's key instead:
the same seed and key always give the same number, whatever the layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, *keys) -> Column:
    """A uniform draw in [0, 1) from 53 bits of ``xxhash64(seed, keys...)``."""
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def open_uniform(seed: int, *keys) -> Column:
    """A uniform draw in (0, 1), safe to pass to a logarithm."""
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, *keys) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = open_uniform(seed, F.lit(1), *keys)
    u2 = open_uniform(seed, F.lit(2), *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
