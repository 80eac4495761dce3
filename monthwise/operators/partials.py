"""Monthly partial results that can be added up.

A month's mean and last value follow from the number and sum of its points and
from the latest one.  Points are only ever added to the stored table, so the
partial results of each load, put together, equal those of the whole table, and
a refresh needs a load's new points but none of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from monthwise import settings
from monthwise.functions import mean_of_units, month_start, value_units


def monthly_partials(staged: DataFrame, keys: list[str]) -> DataFrame:
    """Per entity, indicator and month: ``points``, their sum in ``units`` of the last decimal place, and the ``latest`` point."""
    return staged.groupBy(*keys, "indicator", month_start("obs_date").alias("month")).agg(
        F.count("value").alias("points"), F.sum(value_units("value")).alias("units"),
        F.max(F.struct("obs_date", "value")).alias("latest"))


def wide_from_partials(partials: DataFrame, keys: list[str], rules: dict[str, str] | None = None) -> DataFrame:
    """One wide row per entity and month, equal to pivoting all the points that the partial results were made from.

    ``partials`` may hold several rows per entity, indicator and month, in any order.
    """
    columns = []
    for indicator, rule in (rules or settings.HEADLINE_RULES).items():
        hit = F.col("indicator") == indicator
        if rule == "mean":
            value = mean_of_units(F.sum(F.when(hit, F.col("units"))), F.sum(F.when(hit, F.col("points"))))
        else:
            value = F.max(F.when(hit, F.col("latest")))["value"]
        columns.append(value.alias(indicator))
    return partials.groupBy(*keys, "month").agg(*columns)
