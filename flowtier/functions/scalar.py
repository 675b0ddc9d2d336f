"""Scalar column expressions.

All of them compile to JVM expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a present, finite number; false for NaN and ±Inf; null for null.

    Spark orders NaN above +Inf, so both bounds exclude it.
    """
    c = _col(c)
    return (c > F.lit(-INF)) & (c < F.lit(INF))


def finite_or_null(c) -> Column:
    """The value when finite, else null (NaN and ±Inf become missing)."""
    c = _col(c)
    return F.when(is_finite(c), c)


def zero_non_finite(c) -> Column:
    """The value when finite, else 0.0 (null, NaN and ±Inf become zero)."""
    return F.coalesce(finite_or_null(c).cast("double"), F.lit(0.0))


def safe_divide(a, b) -> Column:
    """a / b, or 0.0 when b is 0; a null operand gives null."""
    a, b = _col(a), _col(b)
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def signed_log1p(c) -> Column:
    """sign(x) · ln(1 + |x|), which compresses heavy-tailed counts both ways."""
    c = _col(c)
    return F.signum(c) * F.log1p(F.abs(c))


def sha256_prefix(text, n_hex: int) -> Column:
    """The first ``n_hex`` lower-case hex digits of SHA-256 of ``text``."""
    return F.substring(F.sha2(_col(text).cast("string"), 256), 1, n_hex)


def softmax(logits) -> Column:
    """Array of logits → array of probabilities, stable against overflow."""
    logits = _col(logits)
    m = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda e: e / total)


def argmax_first(values) -> Column:
    """0-based position of the largest entry; the first one on ties."""
    values = _col(values)
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def bround(c, scale: int) -> Column:
    """Round half to even at ``scale`` decimal places."""
    return F.bround(_col(c), scale)
