"""Column expressions and aggregates with explicit null handling."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 16384 multiples of 2**-39 in [0, 1] can be summed without rounding error.
_FIXED_POINT_SCALE = float(2**39)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Pairwise reduction keeps large expression trees shallow enough for Spark."""
    pairs = [reduce(operator.or_, pair) for pair in batched(conditions, 2)]
    return any_of(pairs) if len(pairs) > 1 else pairs[0]


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def clamp(value: Column | str, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp a value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def binary_label(value: Column | str) -> Column:
    """Convert 0 (no event) or 1 (event) to an integer label. Any other value becomes null."""
    value = as_column(value)
    return F.when(value == 1, 1).when(value == 0, 0)


def inverse_logit(logit: Column) -> Column:
    """Convert a logit to a probability, saturating at 0 or 1 on overflow."""
    return 1.0 / (1.0 + F.exp(-logit))


def log_one_plus_exp(value: Column) -> Column:
    """Compute log(1 + exp(value)) without overflow. This is the log loss for label 0 at that logit."""
    return (value + F.abs(value)) / 2 + F.log1p(F.exp(-F.abs(value)))


def unique_value_or_null(value: Column | str) -> Column:
    """Return the group's only distinct non-null value, or null if there is not exactly one."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def count_missing(value: Column | str) -> Column:
    """Count the nulls in a group."""
    return F.count("*") - F.count(value)


def if_complete(value: Column | str, aggregate: Column) -> Column:
    """Return `aggregate` if `value` has no nulls in the group, otherwise null."""
    return F.when(count_missing(value) == 0, aggregate)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the group's rows that match the condition, returning 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def weighted_mean(value: Column | str, weight: Column | str = "weight") -> Column:
    """Compute the group's weighted mean. `value` must not contain nulls."""
    return F.try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def split_for_exact_sum(value: Column | str) -> tuple[Column, Column]:
    """Split a value into a multiple of 2**-16 and a remainder accurate to 2**-49.

    Each part has an exact, order-independent sum for millions of values with a total below 1e11.
    """
    # Adding and then subtracting a large constant rounds to the spacing of doubles at that magnitude.
    high_part = as_column(value) + 1.5 * 2**36 - 1.5 * 2**36
    return high_part, as_column(value) - high_part + 1.5 * 2**4 - 1.5 * 2**4


def deterministic_mean(probability: Column | str) -> Column:
    """Compute the group's mean of values in [0, 1], accurate to 1e-12 and bit-identical for any row order."""
    return (
        F.avg(F.rint(as_column(probability) * _FIXED_POINT_SCALE)) / _FIXED_POINT_SCALE
    )


def deterministic_sd(probability: Column | str) -> Column:
    """Compute the group's sample standard deviation using `deterministic_mean`."""
    probability = as_column(probability)
    n = F.count(probability)
    has_variance = F.min(probability) < F.max(probability)
    return sd_from_sums(
        n,
        n * deterministic_mean(probability),
        n * deterministic_mean(probability * probability),
        has_variance,
    )


def sd_from_sums(
    n: Column, total: Column, sum_squares: Column, has_variance: Column
) -> Column:
    """Compute the sample standard deviation of n probabilities: null if n < 2, and exactly 0 if all are equal."""
    sum_squared_deviations = F.greatest(
        F.when(has_variance, sum_squares - total * total / n), F.lit(0.0)
    )
    return F.when(n > 1, F.sqrt(sum_squared_deviations / (n - 1)))
