"""The warehouse's model graph as lazy frames.

raw series -- staging -- aligned -+-- macro panel
                                  +-- trend
raw survey -- staging ------------+-- forecast vs actual -- accuracy

``build_models`` composes one logical plan per model.  The aligned table feeds
four models, so callers that act on several of them persist it once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from monthwise.operators import forecast, staging
from monthwise.plans import marts
from monthwise.sources.tables import Warehouse


@dataclass
class Models:
    observations: DataFrame
    forecast_surveys: DataFrame
    indicator_catalog: DataFrame
    series_staging: DataFrame
    survey_staging: DataFrame
    aligned_monthly: DataFrame
    macro_panel: DataFrame
    trend_moving_averages: DataFrame
    forecast_vs_actual: DataFrame
    forecast_accuracy: DataFrame

    def release(self) -> None:
        self.aligned_monthly.unpersist()

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every model as a temporary view, for ``spark.sql`` users.

        Staging and intermediate models are views in the warehouse; registering
        them keeps them lazy, and Catalyst inlines them into each query.
        """
        names = []
        for name, frame in self.__dict__.items():
            frame.createOrReplaceTempView(f"{prefix}{name}")
            names.append(f"{prefix}{name}")
        return names


def build_models(observations: DataFrame, surveys: DataFrame, catalog: DataFrame, as_of: str,
                 persist: bool = True) -> Models:
    """All models for one reporting date, keyed by economy."""
    keys = marts.ECONOMY
    aligned = marts.build_aligned(observations, keys, as_of)
    if persist:
        aligned = aligned.persist(StorageLevel.MEMORY_AND_DISK)
    scored = marts.build_forecast_vs_actual(surveys, aligned, keys)
    accuracy = forecast.forecast_accuracy(scored, keys).withColumn("year", F.col("year").cast("int"))
    return Models(
        observations=observations,
        forecast_surveys=surveys,
        indicator_catalog=catalog,
        series_staging=staging.stage_series(observations),
        survey_staging=staging.stage_forecasts(surveys),
        aligned_monthly=aligned,
        macro_panel=marts.build_panel(aligned, keys),
        trend_moving_averages=marts.build_trend(aligned, keys),
        forecast_vs_actual=scored,
        forecast_accuracy=accuracy,
    )


def warehouse_models(wh: Warehouse, as_of: str, persist: bool = True) -> Models:
    return build_models(wh.observations, wh.surveys, wh.catalog, as_of, persist)
