"""Exact decimal arithmetic for rates and means.

Spark's decimal division keeps only six fractional digits before a later
``round`` sees the value, so a true 0.004999.. could round up to 0.01.  Every
rating stage rounds half away from zero from the exact rational value, so
ratios are computed here with integral division on 38-digit decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def exact_r2(num: Column, den: Column, type_: str = "decimal(9,2)") -> Column:
    """round(num / den, 2), half away from zero, from the exact quotient.

    ``num`` and ``den`` hold whole numbers (integral or scale-0 decimal
    columns).  The result is NULL when either is NULL or ``den`` is 0.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    # |n/d| in hundredths, rounded half up: floor((200|n| + |d|) / (2|d|)).
    k = F.call_function("div", F.abs(n) * F.lit(200) + F.abs(d), F.abs(d) * F.lit(2))
    signed = (F.signum(n) * F.signum(d)).cast("bigint") * k
    value = signed.cast(_WIDE) * F.lit(Decimal("0.01"))
    return F.when(d != 0, value.cast(type_))


def hundredths(num: Column, den: Column) -> Column:
    """``exact_r2`` as a whole number of hundredths, for ``num`` and ``den`` of ordinary size.

    Its 64-bit arithmetic costs a small part of that on wide decimals, so it suits
    rates of every delivery.  ``num`` may be up to about 10^16.
    """
    n, d = num.cast("bigint"), den.cast("bigint")
    k = F.call_function("div", F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -k).otherwise(k))


def from_hundredths(x: Column, type_: str = "decimal(9,2)") -> Column:
    """A whole number of hundredths as a two-place decimal."""
    return (x.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(type_)


def cents(x: Column) -> Column:
    """A two-place decimal as a whole number of hundredths."""
    return (x.cast("decimal(38,2)") * F.lit(100)).cast(_WIDE)


def whole_cents(x: Column) -> Column:
    """``cents`` in 64 bits, for amounts of ordinary size that are added up over many rows."""
    return (x * F.lit(100)).cast("bigint")


def cap_above(x: Column, cap) -> Column:
    """``x`` with values above ``cap`` replaced by ``cap``; NULL stays NULL."""
    return F.when(x > F.lit(cap), F.lit(cap)).otherwise(x).cast("decimal(9,2)")
