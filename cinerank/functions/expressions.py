"""Column expressions shared by the operators. All are built-in Spark expressions, so
they compile into whole-stage code and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the item-based method: neighbourhood size, case-amplification exponent,
# the weight given to a neighbour pair where either item has a zero norm, and the
# prediction when neither the user nor the item has a training rating.
DEFAULT_K = 20
DEFAULT_RHO = 2.5
ZERO_NORM_WEIGHT = 0.000001
DEFAULT_RATING = 2.5

# The five absolute-error buckets of the report, lowest first.
BUCKET_LABELS = [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]

# Every route a prediction can take, in report order.
SOURCES = ["model", "outlier", "no_signal", "cold_user", "cold_item", "cold_both"]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amplify(similarity: Column | str, rho: float = DEFAULT_RHO,
            zero_norm_weight: float = ZERO_NORM_WEIGHT) -> Column:
    """Case amplification keeping the sign: ``s * |s|^(rho-1)``.

    A NULL similarity marks a pair where either item has a zero norm; it gets the small
    constant weight, which is not amplified.
    """
    s = col(similarity)
    return (F.when(s.isNull(), F.lit(zero_norm_weight))
            .otherwise(s * F.pow(F.abs(s), F.lit(float(rho) - 1.0))))


def bounded_similarity(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """``dot / sqrt(norm_a * norm_b)``; NULL when either norm is zero, clipped to [-1, 1]
    so rounding never leaves the range of a cosine."""
    raw = dot / F.sqrt(norm_a * norm_b)
    clipped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw))
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(None).cast("double")).otherwise(clipped)


def round6(c: Column | str) -> Column:
    return F.round(col(c), 6)


def bucket_order(abs_error: Column | str) -> Column:
    """1..5 for the five error buckets; NULL for a missing or NaN error."""
    e = col(abs_error)
    return (F.when(e.isNull() | F.isnan(e), F.lit(None).cast("int"))
            .when(e < 1, 1).when(e < 2, 2).when(e < 3, 3).when(e < 4, 4).otherwise(5))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that yields NULL for a zero denominator instead of raising."""
    return F.try_divide(numerator, denominator)
