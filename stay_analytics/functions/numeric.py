"""Numeric expressions: rounding modes and a guarded correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int = 0) -> Column:
    """Round half away from zero on the scaled binary value.

    ``round(x * 10^d) / 10^d``: the product is rounded half away from zero,
    which gives the same result as SQL engines that round the binary double
    (so 1.005 -> 1.0 at two decimals).
    """
    if digits == 0:
        return F.round(col, 0)
    scale = float(10 ** digits)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Banker's rounding, the rule of Python's built-in ``round``."""
    return F.bround(col, digits)


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over the rows where both sides are non-null.

    Null, rather than an error or NaN, when fewer than two pairs exist or
    either side is constant. Constancy is told by the least and greatest
    value, since merging partitions can leave a tiny variance behind.
    Aggregate expression; use inside ``agg``.
    """
    paired = y.isNotNull() & x.isNotNull()
    varies = [F.min(F.when(paired, c)) < F.max(F.when(paired, c)) for c in (y, x)]
    return F.when(varies[0] & varies[1], F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))))


def mean_rounded(col: Column | str, digits: int = 0) -> Column:
    """Mean of non-null values rounded half away from zero, computed exactly.

    Values are summed as DECIMAL, so the result does not depend on the order
    in which partitions are combined, and a mean that sits exactly on a half
    (4.605 from ratings 4.60 and 4.61) rounds up as decimal arithmetic says,
    rather than as its nearest binary double happens to fall. Aggregate
    expression; returns a double.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.round(F.avg(col.cast("decimal(30,10)")), digits).cast("double")
