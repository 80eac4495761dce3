"""Dashboard and profile jobs on a small warehouse with results worked out by hand."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from monthwise import schemas
from monthwise.plans import ingestion, marts, profiles
from tests import fixtures

AS_OF = "2024-04-30"
JAN, FEB, MAR, APR = fixtures.months(dt.date(2024, 1, 1), 4)
# Series, economy, indicator, and points as (date, value).
SERIES = [
    (1, 7, "meta_selic", [(JAN.replace(day=10), 10), (JAN.replace(day=20), 12), (FEB.replace(day=15), 11), (APR.replace(day=15), 13)]),
    (2, 7, "spread_medio", [(JAN, 20), (FEB, 18), (MAR, None), (APR, 22)]),
    (3, 7, "usd_brl", [(JAN.replace(day=2), 4), (JAN.replace(day=3), 6), (MAR.replace(day=5), 5.5)]),
    (4, 7, "selic_diaria", [(FEB, 0.04)]),
    (5, 7, "igpm", [(JAN, 0.5), (FEB, -0.2)]),
    (6, 8, "meta_selic", [(JAN.replace(day=5), 5)]),
    (7, 8, "spread_medio", []),
    (8, 8, "igpm", []),
]


@pytest.fixture(scope="module")
def warehouse(spark):
    folder = tempfile.mkdtemp(prefix="monthwise-test-")
    points = [(series, economy, indicator, day, value) for series, economy, indicator, held in SERIES for day, value in held]
    registry = [(series, economy, indicator, fixtures.HEADLINE_GROUPS[indicator], "monthly", series != 8, fixtures.STAMP) for series, economy, indicator, _ in SERIES]
    per_meeting = F.when(F.col("indicator") == "meta_selic", "per_meeting").otherwise("monthly")
    tables = {
        "observations": fixtures.observations(spark, points),
        "series_registry": spark.createDataFrame(registry, schemas.SERIES_REGISTRY),
        "indicator_catalog": fixtures.catalog(spark).withColumn("frequency", per_meeting),
        "economies": spark.createDataFrame([(k, f"E{k}", f"Economy {k}", "AAA", None, 2000) for k in (7, 8)], schemas.ECONOMIES),
        "forecast_surveys": spark.createDataFrame([], schemas.FORECAST_SURVEYS),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(table, *columns):
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=str)


def test_profiles_of_series(spark, warehouse):
    coverage = {r["series_id"]: tuple(r)[4:] for r in profiles.series_coverage(spark, warehouse).collect()}
    assert coverage[2] == (JAN, APR, 4, 1, 3) and coverage[3] == (JAN.replace(day=2), MAR.replace(day=5), 3, 0, 2)
    assert coverage[7] == coverage[8] == (None, None, 0, 0, 0)
    behind = {r["series_id"]: (r["last_obs_date"], r["days_behind"]) for r in profiles.series_staleness(spark, warehouse, AS_OF).collect()}
    assert behind.keys() == {1, 2, 3, 4, 5, 6, 7} and behind[2] == (APR, 29) and behind[7] == (None, None)
    assert rows(profiles.series_monthly_gaps(spark, warehouse), "series_id", "gap_month") == [(2, MAR), (3, FEB)]


def test_monthly_values_follow_the_rule_of_their_indicator(spark, warehouse):
    summary = marts.monthly_series_summary(spark, warehouse).where(F.col("month") == F.lit(JAN))
    found = {r["series_id"]: (r["n_points"], r["mean_value"], r["last_date"].day, r["last_value"], r["monthly_value"]) for r in summary.collect()}
    assert found == {1: (2, 11, 20, 12, 12), 2: (1, 20, 1, 20, 20), 3: (2, 5, 3, 6, 5), 5: (1, 0.5, 1, 0.5, 0.5), 6: (1, 5, 5, 5, 5)}


def test_loads_resume_at_the_newest_point_or_ten_years_back(spark, warehouse):
    found = {tuple(r)[:2]: r["resume_date"] for r in ingestion.resume_dates(spark, warehouse, AS_OF).select("economy_id", "source", "resume_date").collect()}
    start = dt.date(2014, 1, 1)
    assert found == {(7, "juros"): APR.replace(day=15), (7, "credito"): APR, (7, "cambio"): MAR.replace(day=5), (7, "inflacao"): FEB, (7, "survey"): start,
                     (8, "juros"): JAN.replace(day=5), (8, "credito"): start, (8, "cambio"): start, (8, "inflacao"): start, (8, "survey"): start}
