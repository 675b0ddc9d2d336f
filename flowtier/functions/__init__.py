"""Column functions built from Spark's native expressions."""

from flowtier.functions.scalar import (
    argmax_first,
    bround,
    finite_or_null,
    is_finite,
    safe_divide,
    sha256_prefix,
    signed_log1p,
    softmax,
    zero_non_finite,
)

__all__ = [
    "argmax_first", "bround", "finite_or_null", "is_finite", "safe_divide",
    "sha256_prefix", "signed_log1p", "softmax", "zero_non_finite",
]
