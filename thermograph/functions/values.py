"""Null, NaN and infinity handling for double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite value; never null."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c: Column) -> Column:
    """The value when it is finite, else null."""
    return F.when(is_finite(c), c)
