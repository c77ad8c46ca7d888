"""Column expressions for the normal distribution: tail probabilities, CRPS and clamped moments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarncast.functions.values import as_column

# Hart's rational approximation of the normal tail (Computer Approximations, 1968), highest power
# first. Its absolute error is below 1e-15. Spark has no built-in error function.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)

# At this z-score, the tail probability underflows to 0 in double precision.
_MAX_Z_SCORE = 40.0


def _polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        F.lit(coefficients[0]),
    )


def _tail_ratio(z: Column) -> Column:
    return _polynomial(z, _TAIL_NUMERATOR) / _polynomial(z, _TAIL_DENOMINATOR)


def _upper_tail(z: Column) -> Column:
    """Compute P(Z > z) for z >= 0."""
    return F.exp(-0.5 * z * z) * _tail_ratio(z)


def _expected_excess(z: Column) -> Column:
    """Compute E[max(Z - z, 0)] for z >= 0."""
    return F.exp(-0.5 * z * z) * (1 / math.sqrt(2 * math.pi) - z * _tail_ratio(z))


def _z_score(distance: Column, sd: Column) -> Column:
    """Convert a distance to a z-score capped at `_MAX_Z_SCORE`. An sd of 0 always returns the cap."""
    return F.least(F.try_divide(distance, sd), F.lit(_MAX_Z_SCORE))


def normal_pdf(z: Column) -> Column:
    """Evaluate the standard normal probability density function."""
    return F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)


def normal_cdf(z: Column) -> Column:
    """Evaluate the standard normal cumulative distribution function."""
    return 0.5 + F.signum(z) * (
        0.5 - _upper_tail(F.least(F.abs(z), F.lit(_MAX_Z_SCORE)))
    )


def normal_crps(observed: Column | str, mean: Column | str, sd: Column | str) -> Column:
    """Compute the continuous ranked probability score of a normal forecast (Gneiting et al., 2005).

    Returns the absolute error if sd is 0, and null if sd is negative or any input is null.
    """
    sd = as_column(sd)
    error = F.abs(as_column(observed) - as_column(mean))
    return error + F.when(sd >= 0, sd) * (
        2 * _expected_excess(_z_score(error, sd)) - 1 / math.sqrt(math.pi)
    )


def clamped_mean(probability: Column, sd: Column) -> Column:
    """Compute the expected value of a probability plus normal noise, after clamping to [0, 1]."""
    return probability + sd * (
        _expected_excess(_z_score(probability, sd))
        - _expected_excess(_z_score(1 - probability, sd))
    )


def clamped_sd(probability: Column, sd: Column) -> Column:
    """Compute the standard deviation of a probability plus normal noise, after clamping to [0, 1]."""
    z_low = _z_score(probability, sd)
    z_high = _z_score(1 - probability, sd)
    first_moment = _expected_excess(z_low) - _expected_excess(z_high)
    second_moment = (
        1
        - _upper_tail(z_low)
        - z_low * _expected_excess(z_low)
        - _upper_tail(z_high)
        - z_high * _expected_excess(z_high)
    )
    return sd * F.sqrt(F.greatest(second_moment - F.pow(first_moment, 2), F.lit(0.0)))
