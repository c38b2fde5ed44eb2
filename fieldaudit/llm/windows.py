"""Windows of neighbouring words as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_windows(hashes: Column, length: int) -> Column:
    """64-bit hashes of every ``length`` neighbouring elements, in order.

    Shifted copies of the array are zipped, which needs no index arithmetic
    per element (that is many times slower in SQL's ANSI mode).
    """
    n = F.greatest(F.size(hashes) - (length - 1), F.lit(0))
    shifted = [F.slice(hashes, k + 1, n).alias(f"w{k}") for k in range(length)]
    return F.transform(F.arrays_zip(*shifted), lambda x: F.xxhash64(F.lit(length), x))


def after(items: Column) -> Column:
    """The array without its first element, so that each place holds its successor."""
    return F.slice(items, 2, F.greatest(F.size(items), F.lit(1)))
