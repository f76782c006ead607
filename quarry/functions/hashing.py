"""Keyed hashing and exact rounding as column expressions.

Random draws are replaced by a keyed hash so that every split, sample and
random choice is repeatable, independent of partitioning and row order, and
computable in SQL engines other than Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_hash(seed, *parts) -> Column:
    """First 8 hex digits of md5(seed || ':' || part1 || ':' || ...) as an unsigned integer."""
    pieces = [F.lit(str(seed))]
    for part in parts:
        pieces += [F.lit(":"), part.cast("string") if isinstance(part, Column) else F.lit(str(part))]
    return F.conv(F.substring(F.md5(F.concat(*pieces)), 1, 8), 16, 10).cast("long")


def keyed_unit(seed, *parts) -> Column:
    """``keyed_hash`` scaled to [0, 1)."""
    return keyed_hash(seed, *parts) / F.lit(TWO_POW_32)


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integral decimals."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def ratio_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """total / count rounded half away from zero to ``places`` decimals, exactly.

    Integer arithmetic on decimals avoids the double-rounding error of
    ``round(avg, 2)`` (for example 1.005 stored as 1.00499...).  NULL when count is 0.
    """
    scale = 10 ** places
    t = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    k = int_div((F.abs(t) * F.lit(2 * scale) + c).cast("decimal(38,0)"),
                (c * F.lit(2)).cast("decimal(38,0)"))
    signed = F.when(t < 0, -k).otherwise(k)
    return F.when(c > 0, signed.cast("double") / F.lit(float(scale)))


def share_pct(count: Column, total: Column) -> Column:
    """round(count / total, 2 places, half-up) * 100 as a whole-number double."""
    return ratio_half_up(count.cast("decimal(38,0)") * F.lit(100), total, 0)
