"""Statistical expressions that are not built into Spark."""

import math
from functools import reduce
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, sqrt, when

Z_95 = 1.959963984540054

# Bernoulli numbers B2, B4, B6 and B8, the coefficients of Stirling's series.
_BERNOULLI = {2: 1 / 6, 4: -1 / 30, 6: 1 / 42, 8: -1 / 30}
# The series is only accurate for large arguments, so first shift them up using the recurrence.
_SHIFT = 7


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return lower and upper Wilson score bounds (JASA 22, 1927), suitable for small samples."""
    k = successes.cast("double")
    n = trials.cast("double")
    centre = (k + z * z / 2) / (n + z * z)
    half_width = sqrt(k * (n - k) / n + z * z / 4) * z / (n + z * z)
    return (
        when(k == 0, 0.0).otherwise(centre - half_width),
        when(k == n, 1.0).otherwise(centre + half_width),
    )


def log_gamma(x: Column) -> Column:
    """Compute the natural logarithm of the gamma function for positive arguments."""
    y = x + _SHIFT
    series = (F.pow(y, 1.0 - k) * (b / (k * (k - 1))) for k, b in _BERNOULLI.items())
    shifted = reduce(add, series, (y - 0.5) * log(y) - y + math.log(2 * math.pi) / 2)
    return shifted - log(reduce(mul, (x + step for step in range(_SHIFT))))


def digamma(x: Column) -> Column:
    """Compute the first derivative of `log_gamma`."""
    y = x + _SHIFT
    series = (F.pow(y, -float(k)) * (-b / k) for k, b in _BERNOULLI.items())
    shifted = reduce(add, series, log(y) - 0.5 / y)
    return shifted - reduce(add, (1 / (x + step) for step in range(_SHIFT)))


def trigamma(x: Column) -> Column:
    """Compute the second derivative of `log_gamma`."""
    y = x + _SHIFT
    series = (F.pow(y, -1.0 - k) * b for k, b in _BERNOULLI.items())
    shifted = reduce(add, series, 1 / y + 0.5 / (y * y))
    return shifted + reduce(add, (F.pow(x + step, -2.0) for step in range(_SHIFT)))
