"""Rate maths and rounding.

Rounding is half away from zero, as in decimal arithmetic.  Two regimes:

* Means, lags, differences and ratios of stored values stay in ``DECIMAL``,
  where Spark's ``round`` is exact half-up.
* Products and powers (compounding, annualising) need ``DOUBLE``.  Their result
  is first rounded to nine places, which removes the binary representation
  noise of a value that is exactly a tie (``6.165`` held as ``6.16499...``),
  then rounded to the target scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

# Places used to strip binary noise before a double is rounded to its scale.
_NOISE_PLACES = 9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def round_decimal(c, scale: int) -> Column:
    """Half-up rounding of a DECIMAL column.

    Means of means and ratios carry the 12-place rounding of their inputs, so a
    value that is exactly a tie can arrive as ``26.6377499999999999``.  It is
    first rounded to nine places, then to ``scale``.
    """
    return F.round(F.round(_col(c), _NOISE_PLACES), scale)


def round_double(c, scale: int) -> Column:
    """Half-up rounding of a DOUBLE column, robust to binary noise at a tie."""
    return F.round(F.round(_col(c).cast("double"), _NOISE_PLACES), scale)


def exact_mean(c, scale: int = 4) -> Column:
    """Aggregate: the unweighted mean of a DECIMAL column with ``scale`` places.

    Equal to ``avg`` over the value widened by four places (a DECIMAL with 12
    places for 4-place inputs), but the sum runs over the values' integer units
    as ``LONG``, which stays in the fast primitive path of the aggregate, where
    a DECIMAL sum this wide would fall back to arbitrary-precision arithmetic.
    Only the final quotient is computed in DECIMAL.  NULLs are skipped; an
    all-NULL group gives NULL.
    """
    units = value_units(c, scale)
    return mean_of_units(F.sum(units), F.count(units), scale)


def value_units(c, scale: int = 4) -> Column:
    """A DECIMAL value as a whole number of units of its last place."""
    return (_col(c) * F.lit(10 ** scale)).cast("long")


def mean_of_units(total: Column, count: Column, scale: int = 4) -> Column:
    """The mean of values whose units add up to ``total``; NULL for no values."""
    quotient = F.try_divide(total.cast("decimal(22,0)"), count.cast("decimal(10,0)"))
    return (quotient * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(20,{scale + 8})")


def to_double(c) -> Column:
    return _col(c).cast("double")


def percent_change(x, base, scale: int = 2) -> Column:
    """``round((x - base) / base * 100, scale)``; NULL for a missing or zero base.

    The base keeps its sign, so -0.20 followed by 0.10 is -150.00.  On DECIMAL
    inputs the quotient is computed exactly before rounding.
    """
    x, base = _col(x), _col(base)
    return F.when(base != 0, round_decimal(F.try_divide((x - base) * F.lit(100), base), scale))


def percent_change_double(x, base, scale: int = 2) -> Column:
    """``percent_change`` for DOUBLE inputs, with noise-robust rounding."""
    x, base = _col(x).cast("double"), _col(base).cast("double")
    return F.when(base != 0, round_double((x - base) / base * F.lit(100.0), scale))


def compound_factor(rate, label: str = "rate") -> Column:
    """``1 + rate / 100`` as a double; a rate of -100 or below fails the job.

    Compounding a loss of 100% or more has no meaning (the logarithm the usual
    formula relies on does not exist), so the query raises instead of returning
    a silently wrong product.
    """
    r = _col(rate)
    return (
        F.when(r <= -100, F.raise_error(F.lit(f"{label} of -100% or below cannot be compounded")))
        .otherwise(F.lit(1.0) + r.cast("double") / F.lit(100.0))
    )


def compounded_rate(factor_product: Column, scale: int = 2) -> Column:
    """``round(100 * (product - 1), scale)`` for a product of compound factors."""
    return round_double((factor_product - F.lit(1.0)) * F.lit(100.0), scale)


def annualize_daily_rate(rate, business_days: int = 252, scale: int = 2) -> Column:
    """``round(((1 + rate/100) ^ business_days - 1) * 100, scale)``.

    A daily rate in percent becomes the equivalent yearly rate; 0.04 per day
    over 252 business days is 10.60 per year.  Negative rates are allowed.
    """
    r = _col(rate).cast("double")
    return round_double((F.pow(F.lit(1.0) + r / F.lit(100.0), F.lit(float(business_days))) - F.lit(1.0))
                        * F.lit(100.0), scale)


def small_dimension(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension only after checking its size.

    Counts the rows (one cheap action on a dimension) and marks the frame for
    broadcast when it holds at most ``max_rows``; a larger frame is returned
    unchanged and the planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
