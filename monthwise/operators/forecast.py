"""Forecast scoring: month-end forecasts, forecast versus outcome, accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from monthwise import settings
from monthwise.functions import month_start, percent_change, round_decimal


def month_end_forecast(forecasts: DataFrame, keys: list[str], value: str = "forecast",
                       date: str = "survey_date") -> DataFrame:
    """The forecast of each month's latest collection, per entity and month.

    Adds ``last_survey_date`` and ``surveys_in_month``.  ``max_by`` keeps this a
    hash aggregate with partial aggregation.
    """
    return forecasts.groupBy(*keys, month_start(date).alias("month")).agg(
        F.max(date).alias("last_survey_date"),
        F.max_by(value, date).alias("forecast"),
        F.count(F.lit(1)).alias("surveys_in_month"),
    )


def with_errors(scored: DataFrame) -> DataFrame:
    """Add ``error`` and ``error_pct`` of ``forecast`` against ``actual``; NULL while the outcome is unknown.

    ``error`` is signed ``actual - forecast``; ``error_pct`` divides by the
    forecast (NULL for a zero forecast).  Both are rounded half away from zero
    to 2 places from exact decimals.
    """
    # Narrow enough that the quotient keeps twelve places before it is rounded.
    actual = F.col("actual").cast("decimal(20,2)")
    return scored.withColumns({"error": round_decimal(actual - F.col("forecast"), 2),
                               "error_pct": percent_change(actual, F.col("forecast"))})


def forecast_vs_actual(month_end: DataFrame, aligned: DataFrame, keys: list[str],
                       label: str = settings.FORECAST_LABEL) -> DataFrame:
    """Score each month-end forecast against the forward 12-month outcome.

    A left join keeps forecasts whose outcome is unknown (open horizon or a
    month outside the aligned table) with unknown errors.
    """
    outcome = aligned.select(*keys, "month", F.col("ipca_12m_fwd").alias("actual"))
    joined = month_end.select(*keys, "month", "forecast").join(outcome, [*keys, "month"], "left")
    return with_errors(joined.select(*keys, "month", F.lit(label).alias("indicator"), "forecast", "actual"))


def forecast_accuracy(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Yearly accuracy over months whose outcome is known.

    ``months_scored`` counts them; the mean absolute error and mean absolute
    percent error use the already rounded errors and are rounded to 2 places.
    A zero forecast counts as a month but not in the percent mean.
    """
    closed = scored.where(F.col("actual").isNotNull())
    return closed.groupBy(*keys, F.year("month").alias("year"), "indicator").agg(
        F.count(F.lit(1)).alias("months_scored"),
        round_decimal(F.avg(F.abs("error")), 2).alias("mean_abs_error"),
        round_decimal(F.avg(F.abs("error_pct")), 2).alias("mean_abs_error_pct"),
    )
