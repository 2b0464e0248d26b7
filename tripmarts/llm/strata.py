"""Columns shared by the operators that treat each source of a corpus as a stratum."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 20_000
"""Rows that one slice of a shuffled stratum has on average; a slice is sorted by one task."""


def stratum(column: str) -> Column:
    """A key that is never NULL: rows without a source form a stratum of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def slices(rows: int) -> int:
    return max(1, math.ceil(rows / SLICE_ROWS))


def slice_of(shuffled: str, count: int) -> Column:
    """Slice 0 to count - 1 of a 64-bit hash, in the order of the hash."""
    return F.least(F.floor((F.col(shuffled) / F.lit(2.0 ** 64) + 0.5) * count), F.lit(count - 1)).cast("int")


def without(df: DataFrame, added: tuple[str, ...]) -> list[str]:
    """Columns of `df` that a result keeps beside `added`; a column of the same name gives way."""
    taken = {name.lower() for name in added}
    return [c for c in df.columns if c.lower() not in taken]
