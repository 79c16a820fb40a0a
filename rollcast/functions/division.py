"""Safe division under the named policies the feature families use.

ANSI mode makes a bare ``x / 0`` raise, so every ratio goes through :func:`divide`.

* ``zero``     – 0 when the divisor is 0; NULL inputs stay NULL.
* ``null``     – NULL when the divisor is 0.
* ``positive`` – 0 unless the divisor is > 0 (NULL divisor gives 0 as well).
* ``sentinel`` – -1 when the divisor is 0.
* ``smoothed`` – numerator / (abs(divisor) + 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLICIES = ("zero", "null", "positive", "sentinel", "smoothed")


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def divide(num, den, policy: str = "null") -> Column:
    n, d = _c(num).cast("double"), _c(den).cast("double")
    if policy == "null":
        return F.try_divide(n, d)
    if policy == "zero":
        return F.when(d == 0, F.when(n.isNotNull(), F.lit(0.0))).otherwise(F.try_divide(n, d))
    if policy == "positive":
        return F.when(d > 0, F.try_divide(n, d)).otherwise(F.lit(0.0))
    if policy == "sentinel":
        return F.when(d == 0, F.when(n.isNotNull(), F.lit(-1.0))).otherwise(F.try_divide(n, d))
    if policy == "smoothed":
        return F.try_divide(n, F.abs(d) + F.lit(1.0))
    raise ValueError(f"unknown division policy {policy!r}; expected one of {POLICIES}")
