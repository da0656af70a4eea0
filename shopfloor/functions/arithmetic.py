"""Division and rounding that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.columns import ColumnOrName, as_column

# Enough precision for sums over any table. Spark preserves a scale of 6 when multiplying these decimals.
_EXACT_DECIMAL_TYPE = "decimal(38,6)"
_MILLION = 1e6


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName | float) -> Column:
    """Return the quotient as an unrounded double, or null if the divisor is zero."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def millionths(value: ColumnOrName) -> Column:
    """Scale a value with up to six decimal places to integer millionths, stored as a double.

    Summing these is faster than summing decimals, and is exact while the unscaled total is below nine billion.
    """
    return F.rint(as_column(value).cast("double") * _MILLION)


def mean_from_millionths(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean from a sum of ``millionths``. Equal means yield identical doubles, so comparison is safe."""
    return safe_divide(total, as_column(count) * _MILLION)


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName | float, scale: int, times: int = 1
) -> Column:
    """Return ``times * dividend / divisor`` rounded half away from zero, or null if the divisor is zero.

    Doubles round ties such as 1.005 incorrectly, so the last digit is computed using integer
    division on decimals.
    """
    numerator = as_column(dividend).cast(_EXACT_DECIMAL_TYPE) * (2 * times * 10**scale)
    denominator = as_column(divisor).cast(_EXACT_DECIMAL_TYPE)
    rounding_offset = F.when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    return integer_divide(
        numerator + rounding_offset, F.when(denominator != 0, denominator * 2)
    ) / float(10**scale)


def percent(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded with ``rounded_ratio``."""
    return rounded_ratio(part, total, scale, times=100)


def round_half_even(value: Column, scale: int) -> Column:
    """Round a double by scaling it, rounding to the nearest integer (ties to even) and scaling back."""
    return F.rint(value * 10**scale) / 10**scale


def remove_float_noise(value: ColumnOrName) -> Column:
    """Round off floating-point error so that it does not affect threshold comparisons or rounding ties."""
    return F.round(value, 11)


def round_half_away(value: Column, scale: int) -> Column:
    """Round a double half away from zero after removing floating-point error."""
    return F.round(remove_float_noise(value), scale)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate: return the mean of values with up to six decimal places, independent of summation order."""
    return mean_from_millionths(F.sum(millionths(value)), F.count(value))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: return the weighted mean, or null if the weights sum to zero. Weights of null values still count."""
    return safe_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: check for more than one distinct value. Floating-point variance can be nonzero for constant input."""
    return F.min(value) < F.max(value)


def sample_stddev(value: ColumnOrName) -> Column:
    """Aggregate: return the sample standard deviation; null for one value and exactly 0 for several equal values."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
