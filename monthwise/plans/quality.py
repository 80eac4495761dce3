"""Data-test jobs over every warehouse layer, and the transform job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise import settings
from monthwise.functions import small_dimension
from monthwise.operators import quality as q
from monthwise.operators.staging import stage_series, union_all
from monthwise.plans import marts
from monthwise.plans.models import Models, warehouse_models
from monthwise.session import ensure_checkpoint_dir, new_work_dir
from monthwise.sources.commits import CommittedTables
from monthwise.sources.planning import newest_stored
from monthwise.sources.tables import Warehouse

# Columns each model declares non-null.
NOT_NULL = {
    "observations": ["series_id", "indicator", "obs_date"],
    "forecast_surveys": ["indicator", "survey_date", "median"],
    "series_staging": ["indicator", "obs_date", "value"],
    "survey_staging": ["survey_date", "forecast"],
    "aligned_monthly": ["economy_id", "month"],
    "macro_panel": ["economy_id", "month"],
    "trend_moving_averages": ["economy_id", "month"],
    "forecast_vs_actual": ["month", "indicator"],
    "forecast_accuracy": ["year", "indicator"],
}
# Keys each model declares unique, one entry per check.
UNIQUE = [
    ("aligned_monthly", ["economy_id", "month"]),
    ("macro_panel", ["economy_id", "month"]),
    ("trend_moving_averages", ["economy_id", "month"]),
    ("indicator_catalog", ["code"]),
    ("indicator_catalog", ["indicator"]),
]
MODEL_NAMES = ["aligned_monthly", "forecast_vs_actual", "macro_panel", "trend_moving_averages", "forecast_accuracy"]


def row_checks(models: Models) -> dict[str, list[q.RowCheck]]:
    """All single-row rules of each table, evaluated in one scan per table."""
    checks = {name: [q.not_null(c) for c in cols] for name, cols in NOT_NULL.items()}
    low, high = settings.POLICY_RATE_RANGE
    checks["macro_panel"] += [
        q.between("meta_selic", low, high),
        q.predicate("negative_policy_rate", "meta_selic", F.col("meta_selic") < 0),
    ]
    checks["forecast_vs_actual"].append(q.accepted_values("indicator", settings.ACCEPTED_FORECAST_LABELS))
    low, high = settings.MONTHS_SCORED_RANGE
    checks["forecast_accuracy"] += [
        q.accepted_values("indicator", settings.ACCEPTED_FORECAST_LABELS),
        q.between("months_scored", low, high),
    ]
    return checks


# Views that are filters of a raw table, checked in the raw table's scan.
STAGED_FROM = {"series_staging": "observations", "survey_staging": "forecast_surveys"}


def _raw_scans(models: Models, checks: dict[str, list[q.RowCheck]]) -> list[DataFrame]:
    """Row checks of the raw tables and their staged views, one scan per raw table.

    The series scan also carries the referential check of staged indicators: it
    is joined to the size-checked set of catalog indicators on the way.
    """
    known = small_dimension(models.indicator_catalog.select("indicator").distinct()
                            .withColumn("_known", F.lit(True)))
    obs = models.observations.join(known, "indicator", "left")
    staged = F.col("value").isNotNull()
    obs_checks = [("observations", F.lit(True), c) for c in checks["observations"]]
    obs_checks += [("series_staging", staged, c) for c in checks["series_staging"]]
    obs_checks.append(("series_staging", staged, q.predicate(
        "relationships", "indicator", F.col("indicator").isNotNull() & F.col("_known").isNull())))
    surveys = models.forecast_surveys.withColumn("forecast", F.col("median"))
    staged_survey = ((F.col("indicator") == settings.FORECAST_INDICATOR)
                     & (F.col("horizon") == settings.FORECAST_HORIZON) & F.col("median").isNotNull())
    survey_checks = [("forecast_surveys", F.lit(True), c) for c in checks["forecast_surveys"]]
    survey_checks += [("survey_staging", staged_survey, c) for c in checks["survey_staging"]]
    return [q.scoped_check_summary(obs, obs_checks), q.scoped_check_summary(surveys, survey_checks)]


def suite_summary(models: Models, only: tuple[str, ...] | None = None) -> DataFrame:
    """Failures per table, check and column for every data test, or for those of some marts.

    Each table is scanned once for all of its row checks; staged views are
    checked inside their raw table's scan.  Uniqueness needs its own grouping.
    """
    checks = row_checks(models)
    raw = {"observations", "forecast_surveys", *STAGED_FROM}
    parts = [q.row_check_summary(getattr(models, table), table, table_checks)
             for table, table_checks in checks.items() if table not in raw and (only is None or table in only)]
    parts += [q.unique_summary(getattr(models, table), table, cols) for table, cols in UNIQUE if only is None or table in only]
    if only is None:
        parts += _raw_scans(models, checks)
        parts.append(q.unique_summary(models.observations, "observations", ["series_id", "obs_date"],
                                      "compound_unique"))
    return union_all(parts)


def _models(spark: SparkSession, base_dir: str, as_of: str | None, persist: bool = False,
            loads_dir: str | None = None) -> Models:
    """The model graph; jobs that read the aligned table several times persist it."""
    return warehouse_models(Warehouse(spark, base_dir, loads_dir), settings.as_of_of(spark, as_of), persist)


def _finished(report: DataFrame, models: Models) -> DataFrame:
    """Compute a small report once and free the models it was made from."""
    ensure_checkpoint_dir(report.sparkSession)
    report = report.checkpoint(eager=True)
    models.release()
    return report


def quality_suite(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Every data test of the warehouse layers, one summary row per check."""
    models = _models(spark, base_dir, as_of, persist=True)
    return _finished(suite_summary(models), models)


def not_null_violations(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """NULL counts of every declared non-null column across the layers."""
    models = _models(spark, base_dir, as_of, persist=True)
    return _finished(union_all([q.null_counts(getattr(models, t), t, cols) for t, cols in NOT_NULL.items()]), models)


def unique_violations(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Key values occurring more than once in tables with a unique key."""
    models = _models(spark, base_dir, as_of)
    return union_all([q.unique_violations(getattr(models, t), t, cols) for t, cols in UNIQUE])


def observation_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series with two stored points on one date."""
    return q.repeated_keys(Warehouse(spark, base_dir).observations, ["series_id", "obs_date"])


def accepted_values_violations(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Forecast-table indicator labels outside the accepted list."""
    models = _models(spark, base_dir, as_of)
    accepted = settings.ACCEPTED_FORECAST_LABELS
    parts = []
    for table in ("forecast_vs_actual", "forecast_accuracy"):
        bad = getattr(models, table).where(F.col("indicator").isNotNull() & ~F.col("indicator").isin(*accepted))
        parts.append(bad.groupBy(F.col("indicator").alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
                     .select(F.lit(table).alias("table_name"), "value", "occurrences"))
    return union_all(parts)


def orphan_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged points whose indicator is missing from the indicator dimension."""
    wh = Warehouse(spark, base_dir)
    return q.orphans(stage_series(wh.observations), wh.catalog, "indicator").select(
        "series_id", "obs_date", "economy_id", "indicator")


def range_violations(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Mart values outside their inclusive ranges."""
    models = _models(spark, base_dir, as_of)
    low, high = settings.POLICY_RATE_RANGE
    panel = models.macro_panel.where(F.col("meta_selic").isNotNull() & ~F.col("meta_selic").between(low, high))
    low, high = settings.MONTHS_SCORED_RANGE
    acc = models.forecast_accuracy.where(F.col("months_scored").isNotNull()
                                         & ~F.col("months_scored").between(low, high))
    return panel.select(F.lit("macro_panel").alias("table_name"), "economy_id", F.col("month").alias("period"),
                        F.lit("meta_selic").alias("column_name"), F.col("meta_selic").cast("double").alias("value")
                        ).unionByName(
        acc.select(F.lit("forecast_accuracy").alias("table_name"), "economy_id",
                   F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("period"),
                   F.lit("months_scored").alias("column_name"), F.col("months_scored").cast("double").alias("value")))


def negative_policy_rate_months(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Panel months with a negative policy-rate target (zero and NULL pass)."""
    models = _models(spark, base_dir, as_of)
    return models.macro_panel.where(F.col("meta_selic") < 0).select(
        "economy_id", "month", F.col("meta_selic").cast("double"))


def source_freshness(spark: SparkSession, base_dir: str, now: str | None = None) -> DataFrame:
    """Age of the newest load per economy and source, graded pass, warn or error."""
    wh = Warehouse(spark, base_dir)
    series = newest_stored(wh.observations.where(F.col("series_group").isin(*settings.SERIES_GROUPS)))
    return freshness_of(wh.economies, series.unionByName(newest_stored(wh.surveys)), settings.now_of(spark, now))


def freshness_of(economies: DataFrame, newest: DataFrame, now: str) -> DataFrame:
    """Grade every economy's sources by the ``newest_load`` of each in ``newest``."""
    sources = settings.SERIES_GROUPS + (settings.SURVEY_SOURCE,)
    grid = economies.select("economy_id", F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))
    joined = grid.join(newest, ["economy_id", "source"], "left")
    age, status = q.freshness(F.col("newest_load"), F.lit(now).cast("timestamp_ntz"), settings.FRESHNESS_WARN_HOURS,
                              settings.FRESHNESS_ERROR_HOURS)
    return joined.select("economy_id", "source", "newest_load", age.alias("age_hours"), status.alias("status"))


def transform_run(spark: SparkSession, base_dir: str, as_of: str | None = None,
                  out_dir: str | None = None, loads_dir: str | None = None) -> DataFrame:
    """Build the views, write the three marts, then run every model's data tests.

    The panel, trend and accuracy marts get new versions below ``out_dir``, all
    at once, and so does ``failed_tests``, which names each failing test; a run
    that is stopped leaves the versions before.  Rows that loads
    appended below ``loads_dir`` count as stored.
    Returns one row per model: its row count and the violating rows its checks
    found.  A failing check reports; it never changes a model's rows.
    """
    versions = CommittedTables(spark, out_dir or new_work_dir(spark, "marts"))
    ensure_checkpoint_dir(spark)
    models = _models(spark, base_dir, as_of, persist=True, loads_dir=loads_dir)
    published = {
        "macro_panel": marts.present(models.macro_panel, ["economy_id", "month"], marts.PANEL_COLUMNS),
        "trend_moving_averages": marts.present(models.trend_moving_averages, ["economy_id", "month"],
                                               list(marts.TREND_SPEC)),
        "forecast_accuracy": models.forecast_accuracy.select(
            "economy_id", "year", "indicator", "months_scored", F.col("mean_abs_error").cast("double"),
            F.col("mean_abs_error_pct").cast("double")),
    }
    order = {"macro_panel": ["economy_id", "month"], "trend_moving_averages": ["economy_id", "month"],
             "forecast_accuracy": ["economy_id", "year", "indicator"]}
    written = versions.replace(**{name: frame.sortWithinPartitions(*order[name]) for name, frame in published.items()})
    tested = Models(**{**models.__dict__, **written})
    summary = suite_summary(tested, only=tuple(MODEL_NAMES)).checkpoint(eager=True)
    versions.replace(failed_tests=summary.where("failures > 0"))
    failures = summary.groupBy(F.col("table_name").alias("model")).agg(F.sum("failures").alias("failures"))
    counts = union_all([
        (written[name] if name in written else getattr(models, name))
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
        for name in MODEL_NAMES
    ])
    summary = counts.join(failures, "model", "left").select(
        "model", "rows", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")).checkpoint(eager=True)
    models.release()
    return summary
