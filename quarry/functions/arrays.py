"""Array and activation helpers for column expressions, evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_array(values: Sequence[float]) -> Column:
    """A literal array<double> column."""
    return F.array(*[F.lit(float(v)) for v in values])


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
