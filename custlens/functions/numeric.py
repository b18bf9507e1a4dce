"""Exact money and ratio arithmetic.

Money columns stay doubles in the tables, but every aggregate is computed in
whole cents and every rounded ratio with integer arithmetic.  So results do not
depend on summation order, and halves round away from zero exactly, while a
total stays below 90 trillion (2**53 cents).  Larger amounts are summed and
divided as doubles: they lose their last digits, but no row and no job is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 2
_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """A money double as a whole number of minor units."""
    return F.round(_col(c) * F.lit(float(10**scale)))


def money_from_cents(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Minor units back to a double holding the exact decimal value."""
    return _col(c).cast("double") / F.lit(float(10**scale))


def exact_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """numerator / denominator rounded to ``scale`` places, halves away from zero.

    Both arguments are whole numbers.  With ``A = 2*|n|*10^s + |d|`` and
    ``B = 2*|d|`` the rounded quotient is ``(A - A mod B) / B``, evaluated in
    whole numbers so nothing is lost to floating point; the sign is then
    restored.  These are 64-bit integers where they suffice, else the much slower
    38-digit decimals.  Where even these are too short, the quotient of doubles is
    rounded.  NULL when either side is NULL or the denominator is 0.
    """
    n, d = _col(numerator), _col(denominator)
    short = (F.abs(n) < F.lit(10 ** (18 - scale))) & (F.abs(d) < F.lit(10**18)) & (d != 0)
    sn, sd = F.abs(n).cast("long"), F.abs(d).cast("long")
    quick = F.call_function("div", sn * F.lit(2 * 10**scale) + sd, sd * 2)
    an, ad = F.abs(n).try_cast(_WIDE), F.abs(d).try_cast(_WIDE)
    a = F.try_add(F.try_multiply(an, F.lit(2 * 10**scale).cast("decimal(18,0)")), ad)
    b = F.try_multiply(ad, F.lit(2).cast("decimal(1,0)"))
    q = F.try_divide(F.try_subtract(a, F.try_mod(a, b)), b)
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    restored = lambda quotient: sign * quotient.cast("double") / F.lit(float(10**scale))
    rough = F.round(n.cast("double") / d.cast("double"), scale)
    return F.when(short, restored(quick)).when(n.isNotNull() & d.isNotNull() & (d != 0), F.coalesce(restored(q), rough))


def rounded_money(total_cents: Column | str, scale: int = 2, money_scale: int = MONEY_SCALE) -> Column:
    """A sum of minor units rounded to ``scale`` places as a double."""
    return exact_ratio(total_cents, F.lit(10**money_scale), scale)
