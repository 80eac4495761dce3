"""Transform jobs: the aligned table, the marts and the long-form series views.

Internal frames keep DECIMAL values; ``present`` casts to the published DOUBLE
columns at the very end, so every rounding happens on exact values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise import settings
from monthwise.functions import annualize_daily_rate, exact_mean, month_start
from monthwise.operators import forecast, monthly, staging, windows
from monthwise.operators.sinks import refresh_partitioned_table, write_table
from monthwise.session import new_work_dir
from monthwise.sources.commits import CommittedTables
from monthwise.sources.tables import Warehouse

ECONOMY = ["economy_id"]
SERIES = ["series_id"]

ALIGNED_COLUMNS = ["ipca", "ipca15", "igpm", "ipca_12m", "ipca_12m_fwd", "meta_selic", "selic_diaria",
                   "selic_annualized", "usd_brl", "eur_brl", "inadimplencia_pf", "spread_medio"]
PANEL_VALUES = ["ipca", "ipca15", "igpm", "ipca_12m", "meta_selic", "selic_annualized", "usd_brl", "eur_brl",
                "inadimplencia_pf", "spread_medio"]
PANEL_CHANGES = {
    "ipca_mom": ("ipca", 1),
    "ipca_yoy": ("ipca", 12),
    "usd_brl_mom": ("usd_brl", 1),
    "usd_brl_yoy": ("usd_brl", 12),
    "meta_selic_yoy": ("meta_selic", 12),
}
PANEL_COLUMNS = PANEL_VALUES + list(PANEL_CHANGES)
TREND_SPEC = {
    f"{x}_ma{n}": (x, n, scale)
    for x, scale in (("meta_selic", 2), ("ipca", 2), ("usd_brl", 4))
    for n in (3, 6, 12)
}


def present(df: DataFrame, keys: list[str], columns: list[str], extra_keys: list[str] | None = None) -> DataFrame:
    """Select keys and cast value columns to DOUBLE for publication."""
    return df.select(*keys, *(extra_keys or []), *[F.col(c).cast("double").alias(c) for c in columns])


def publish(mart: DataFrame, name: str, out_dir: str | None, order: list[str]) -> DataFrame:
    """Write a mart as the newest version of table ``name`` below ``out_dir``, and return it.

    Until it is complete, and after a rebuild that failed, readers have the version before:
    ``CommittedTables(spark, out_dir).newest(name)``.
    """
    tables = CommittedTables(mart.sparkSession, out_dir or new_work_dir(mart.sparkSession, "marts"))
    return tables.replace(**{name: mart.sortWithinPartitions(*order)})[name]


# --- operators over frames -------------------------------------------------------------------------------------

def build_aligned(observations: DataFrame, keys: list[str], as_of: str) -> DataFrame:
    """Aligned monthly table (internal types) from stored observations."""
    return monthly.aligned_monthly(staging.stage_series(observations), keys, as_of)


def build_panel(aligned: DataFrame, keys: list[str]) -> DataFrame:
    """Macro panel (internal types): headline values plus MoM and YoY changes."""
    base = aligned.select(*keys, "month", *PANEL_VALUES)
    return windows.with_changes(base, keys, PANEL_CHANGES)


def build_trend(aligned: DataFrame, keys: list[str]) -> DataFrame:
    """Trend table (internal types): 3-, 6- and 12-row moving averages."""
    base = aligned.select(*keys, "month", "meta_selic", "ipca", "usd_brl")
    return windows.with_moving_averages(base, keys, TREND_SPEC).select(*keys, "month", *TREND_SPEC)


def build_forecast_vs_actual(surveys: DataFrame, aligned: DataFrame, keys: list[str]) -> DataFrame:
    month_end = forecast.month_end_forecast(staging.stage_forecasts(surveys), keys)
    return forecast.forecast_vs_actual(month_end, aligned, keys)


# --- jobs ------------------------------------------------------------------------------------------------------

def aligned_monthly(spark: SparkSession, base_dir: str, as_of: str | None = None,
                    loads_dir: str | None = None) -> DataFrame:
    """Each economy's headline series aligned to one wide row per month."""
    wh = Warehouse(spark, base_dir, loads_dir)
    aligned = build_aligned(wh.observations, ECONOMY, settings.as_of_of(spark, as_of))
    return present(aligned, ECONOMY + ["month"], ALIGNED_COLUMNS)


def macro_panel(spark: SparkSession, base_dir: str, as_of: str | None = None, out_dir: str | None = None,
                loads_dir: str | None = None) -> DataFrame:
    """Write the monthly macro panel per economy with MoM and YoY percent changes."""
    wh = Warehouse(spark, base_dir, loads_dir)
    panel = build_panel(build_aligned(wh.observations, ECONOMY, settings.as_of_of(spark, as_of)), ECONOMY)
    return publish(present(panel, ECONOMY + ["month"], PANEL_COLUMNS), "macro_panel", out_dir, ECONOMY + ["month"])


def single_economy_panel(spark: SparkSession, base_dir: str, economy_id: int = 1,
                         as_of: str | None = None) -> DataFrame:
    """The macro panel of one economy, computed as one unkeyed set of series."""
    wh = Warehouse(spark, base_dir)
    obs = wh.observations.where(F.col("economy_id") == economy_id)
    panel = build_panel(build_aligned(obs, [], settings.as_of_of(spark, as_of)), [])
    return present(panel, ["month"], PANEL_COLUMNS)


def trend_moving_averages(spark: SparkSession, base_dir: str, as_of: str | None = None, out_dir: str | None = None,
                          loads_dir: str | None = None) -> DataFrame:
    """Write trailing 3-, 6- and 12-month averages of policy rate, inflation and dollar."""
    wh = Warehouse(spark, base_dir, loads_dir)
    trend = build_trend(build_aligned(wh.observations, ECONOMY, settings.as_of_of(spark, as_of)), ECONOMY)
    return publish(present(trend, ECONOMY + ["month"], list(TREND_SPEC)), "trend_moving_averages", out_dir, ECONOMY + ["month"])


def forecast_vs_actual(spark: SparkSession, base_dir: str, as_of: str | None = None,
                       loads_dir: str | None = None) -> DataFrame:
    """Month-end 12-month inflation forecast against the realised outcome."""
    wh = Warehouse(spark, base_dir, loads_dir)
    aligned = build_aligned(wh.observations, ECONOMY, settings.as_of_of(spark, as_of))
    scored = build_forecast_vs_actual(wh.surveys, aligned, ECONOMY)
    return present(scored, ECONOMY + ["month", "indicator"], ["forecast", "actual", "error", "error_pct"])


def forecast_accuracy(spark: SparkSession, base_dir: str, as_of: str | None = None, out_dir: str | None = None,
                      loads_dir: str | None = None) -> DataFrame:
    """Write the yearly forecast accuracy per economy."""
    wh = Warehouse(spark, base_dir, loads_dir)
    aligned = build_aligned(wh.observations, ECONOMY, settings.as_of_of(spark, as_of))
    acc = forecast.forecast_accuracy(build_forecast_vs_actual(wh.surveys, aligned, ECONOMY), ECONOMY)
    acc = acc.select(*ECONOMY, F.col("year").cast("int"), "indicator", "months_scored",
                     F.col("mean_abs_error").cast("double"), F.col("mean_abs_error_pct").cast("double"))
    return publish(acc, "forecast_accuracy", out_dir, ECONOMY + ["year"])


def month_end_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing forecast of every month per economy, indicator and horizon."""
    wh = Warehouse(spark, base_dir)
    staged = wh.surveys.where(F.col("median").isNotNull()).withColumnRenamed("median", "forecast")
    out = forecast.month_end_forecast(staged, ["economy_id", "indicator", "horizon"])
    return out.select("economy_id", "indicator", "horizon", "month", "last_survey_date",
                      F.col("forecast").cast("double"), "surveys_in_month")


def series_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored points with a value, all groups in one long typed table."""
    return staging.stage_series(Warehouse(spark, base_dir).observations)


def survey_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored 12-month inflation forecasts with a known median."""
    return staging.stage_forecasts(Warehouse(spark, base_dir).surveys)


def _summary(wh: Warehouse) -> DataFrame:
    return monthly.monthly_summary(staging.stage_series(wh.observations), wh.catalog)


def monthly_series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean, last value and point count of every series."""
    s = _summary(Warehouse(spark, base_dir))
    return s.select("series_id", "month", "economy_id", "indicator", "n_points",
                    F.col("mean_value").cast("double"), "last_date", F.col("last_value").cast("double"),
                    F.col("monthly_value").cast("double"))


def _percent_series(wh: Warehouse) -> DataFrame:
    s = _summary(wh).where(F.col("unit") == settings.MONTHLY_PERCENT_UNIT)
    return s.select("series_id", "month", "economy_id", "indicator", F.col("monthly_value").alias("monthly_rate"))


def trailing_compounded_12m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 12-month compounded rate of every monthly percent-change series."""
    out = windows.trailing_compounded(_percent_series(Warehouse(spark, base_dir)), SERIES, "monthly_rate",
                                      "compounded_12m")
    return out.select("series_id", "month", "economy_id", "indicator", F.col("monthly_rate").cast("double"),
                      "compounded_12m")


def forward_compounded_12m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward 12-month compounded rate of every monthly percent-change series."""
    out = windows.forward_compounded(_percent_series(Warehouse(spark, base_dir)), SERIES, "monthly_rate",
                                     "forward_12m")
    return out.select("series_id", "month", "economy_id", "indicator", F.col("monthly_rate").cast("double"),
                      "forward_12m")


def _valued_series(wh: Warehouse) -> DataFrame:
    s = _summary(wh).where(F.col("monthly_value").isNotNull())
    return s.select("series_id", "month", "economy_id", "indicator", F.col("monthly_value").alias("value"))


def percent_change_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month and year-over-year change of every series, long form."""
    out = windows.with_changes(_valued_series(Warehouse(spark, base_dir)), SERIES,
                               {"mom": ("value", 1), "yoy": ("value", 12)})
    return present(out, ["series_id", "month", "economy_id", "indicator"], ["value", "mom", "yoy"])


def moving_averages_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 3-, 6- and 12-month averages of every series, long form."""
    spec = {"ma3": ("value", 3, 4), "ma6": ("value", 6, 4), "ma12": ("value", 12, 4)}
    out = windows.with_moving_averages(_valued_series(Warehouse(spark, base_dir)), SERIES, spec)
    return present(out, ["series_id", "month", "economy_id", "indicator"], ["value", "ma3", "ma6", "ma12"])


def annualized_overnight_rate(spark: SparkSession, base_dir: str,
                              business_days: int = settings.BUSINESS_DAYS_PER_YEAR) -> DataFrame:
    """Monthly mean overnight rate and its annualised equivalent per economy."""
    obs = Warehouse(spark, base_dir).observations
    daily = obs.where((F.col("indicator") == "selic_diaria") & F.col("value").isNotNull())
    monthly_mean = daily.groupBy("economy_id", month_start("obs_date").alias("month")).agg(
        exact_mean(F.col("value")).alias("mean_daily_rate"))
    return monthly_mean.select("economy_id", "month", F.col("mean_daily_rate").cast("double"),
                               annualize_daily_rate(F.col("mean_daily_rate"), business_days).alias("annualized_rate"))


def refresh_panel(spark: SparkSession, panel_path: str, fresh_panel: DataFrame,
                  lookback_months: int = settings.PANEL_LOOKBACK_MONTHS) -> DataFrame:
    """Merge a freshly computed panel into the stored panel table at ``panel_path``.

    Per economy, fresh rows of the last ``lookback_months`` months before the
    stored table's latest month (and any later ones) replace or add stored
    rows; older stored rows keep their values.  The fresh panel's changes must
    be computed on its full history, so the first rows of the lookback keep
    their year-over-year values.  Repeating a refresh with the same inputs
    changes nothing.  The table is partitioned by year and only touched years
    are rewritten.  Returns the stored table afterwards.
    """
    fresh = fresh_panel.withColumn("year", F.year("month"))
    refresh_partitioned_table(spark, panel_path, fresh, ECONOMY, "month", lookback_months, "year")
    return spark.read.parquet(panel_path).select(*ECONOMY, "month", *PANEL_COLUMNS)


def store_panel(panel: DataFrame, panel_path: str) -> None:
    """Write a panel as the stored, year-partitioned panel table."""
    write_table(panel.withColumn("year", F.year("month")), panel_path, partition_by=["year"],
                sort_within=[*ECONOMY, "month"])
