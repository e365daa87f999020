"""Money arithmetic: cent rounding, exact sums and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into NULL, so NaN never poisons a sum."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_cents(c: str | Column) -> Column:
    """Round to cents, exact halves to even, on the double value ``x * 100``.

    ``F.round`` rounds half up on the decimal text and ``F.bround`` works on
    a decimal conversion; both disagree with the half-even rounding of the
    binary value that the business rules use.  ``rint`` is exactly that.
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def money_sum(c: str | Column, scale: int = 100) -> Column:
    """Sum of a money column, exact to 1/scale, 0 when there is nothing to sum.

    Each value is rounded to a whole number of cents and the cents are summed
    as 64-bit integers, so the total does not depend on partitioning or row
    order and equals the exact sum of the cent amounts.  An amount beyond
    about 9 x 10^16 reais fails the job, as does such a total under ANSI
    mode, rather than giving a wrong number.  NaN counts as missing.
    """
    rounded = F.rint(nan_to_null(_col(c) * F.lit(float(scale))))
    cents = F.when(F.abs(rounded) >= F.lit(float(2 ** 63)),
                   F.raise_error(F.lit("amount too large to sum in cents"))).otherwise(rounded.cast("bigint"))
    return F.coalesce(F.sum(cents), F.lit(0).cast("bigint")).cast("double") / F.lit(float(scale))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)
