"""Aggregate expressions that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over the rows where both sides are non-null.

    Null when fewer than two pairs exist or either side is constant.  Spark's
    ``corr`` raises a division-by-zero error there under ANSI mode.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int | Column) -> Column:
    """Bin number 1..bins of ``x`` in equal-width bins over [lo, hi].

    The last bin is closed so ``hi`` lands in bin ``bins``; when lo equals hi
    every value is in bin 1.
    """
    nb = bins if isinstance(bins, Column) else F.lit(bins)
    raw = F.floor(nb * (x - lo) / (hi - lo)) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(nb.cast("long"), raw)).cast("int")


def bin_lower(bin_no: Column, lo: Column, hi: Column, bins: int | Column) -> Column:
    nb = bins if isinstance(bins, Column) else F.lit(bins)
    return lo + (bin_no - 1) * (hi - lo) / nb


def bin_upper(bin_no: Column, lo: Column, hi: Column, bins: int | Column) -> Column:
    nb = bins if isinstance(bins, Column) else F.lit(bins)
    return lo + bin_no * (hi - lo) / nb


def sturges_bins(n: Column) -> Column:
    """ceil(log2(n)) + 1 computed exactly on integers (1 for n <= 1).

    ceil(log2(n)) is the bit length of n - 1, read from its binary text, so
    powers of two never suffer from floating-point log error.
    """
    return F.when(n <= 1, F.lit(1)).otherwise(F.length(F.bin(n - 1)) + 1).cast("int")
