"""Exact two-decimal arithmetic.

Weights, weekly averages and changes are values with two decimals. Adding and
averaging them as binary doubles makes half-way cases depend on summation
order, so every quantity is carried as a whole number of hundredths (BIGINT)
and divided by 100 only on output. Division results are rounded half to even
with ``rint``; for integer numerators and denominators below 2**53 a double
quotient is exactly ``m + 0.5`` only when the true quotient is, so the tie
rule is applied exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round half to even to 2 decimals of the number as written.

    ``bround`` on a double works on its shortest decimal representation, so
    81.30000305175781 gives 81.3 and 72.125 gives 72.12. On a decimal it is
    exact.
    """
    return F.bround(x, 2)


def to_hundredths(weight: Column) -> Column:
    """Weight in kg -> BIGINT hundredths, after rounding half to even to 2 places."""
    return F.rint(round2(weight).cast("double") * 100).cast("long")


def from_hundredths(h: Column) -> Column:
    """BIGINT hundredths -> DOUBLE with 2 decimals."""
    return (h.cast("double") / 100).cast("double")


def div_half_even(num: Column, den: Column) -> Column:
    """Integer quotient rounded half to even; null when den is 0 or null."""
    return F.rint(F.try_divide(num.cast("double"), den.cast("double"))).cast("long")


def div_toward_zero(num: Column, den: Column) -> Column:
    """Integer quotient truncated toward zero (-745 / 2 gives -372); null when den is 0.

    Decimal division keeps the quotient exact before the cast truncates it.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return F.when(d != 0, (n / d).cast("long"))
