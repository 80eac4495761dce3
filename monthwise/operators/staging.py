"""Staging: typed, non-null points and forecasts ready for the monthly models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from monthwise import settings

STAGED_SERIES_COLUMNS = ["series_id", "economy_id", "indicator", "series_group", "obs_date", "value"]
STAGED_SURVEY_COLUMNS = ["economy_id", "indicator", "horizon", "survey_date", "forecast"]


def stage_series(observations: DataFrame) -> DataFrame:
    """Stored observations that carry a value, all groups in one long table.

    NULL-valued points are dropped; the load stamp is not carried.  Repeated
    rows would stay, so the uniqueness check downstream still sees them.
    """
    return observations.where(F.col("value").isNotNull()).select(*STAGED_SERIES_COLUMNS)


def stage_forecasts(surveys: DataFrame, indicator: str = settings.FORECAST_INDICATOR,
                    horizon: str = settings.FORECAST_HORIZON) -> DataFrame:
    """Survey answers of one indicator and horizon whose median is known.

    The median becomes ``forecast``; matching is exact and case-sensitive.
    """
    return (
        surveys.where((F.col("indicator") == indicator) & (F.col("horizon") == horizon)
                      & F.col("median").isNotNull())
        .select("economy_id", "indicator", "horizon", "survey_date", F.col("median").alias("forecast"))
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; duplicates stay."""
    return reduce(DataFrame.unionByName, frames)
