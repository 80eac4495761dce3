"""Column expressions shared by the operators.

All are plain functions over ``Column``: Catalyst folds and optimises them and
they stay inside whole-stage code generation.
"""

from monthwise.functions.rates import (
    annualize_daily_rate,
    compound_factor,
    compounded_rate,
    exact_mean,
    mean_of_units,
    month_start,
    percent_change,
    percent_change_double,
    round_decimal,
    round_double,
    small_dimension,
    to_double,
    value_units,
)

__all__ = [
    "annualize_daily_rate",
    "compound_factor",
    "compounded_rate",
    "exact_mean",
    "mean_of_units",
    "month_start",
    "percent_change",
    "percent_change_double",
    "round_decimal",
    "round_double",
    "small_dimension",
    "to_double",
    "value_units",
]
