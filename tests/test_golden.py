"""Golden cases on the eighteen-month constant fixture."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.operators import forecast
from monthwise.plans import marts
from monthwise.plans.models import build_models
from tests import fixtures

AS_OF = "2024-07-01"


@pytest.fixture(scope="module")
def models(spark):
    obs, surveys = fixtures.constant_fixture(spark)
    m = build_models(obs, surveys, fixtures.catalog(spark), AS_OF)
    yield m
    m.release()


def _rows(df, order="month"):
    return [r.asDict() for r in df.orderBy(order).collect()]


def test_aligned_table(models):
    rows = _rows(marts.present(models.aligned_monthly, ["economy_id", "month"], marts.ALIGNED_COLUMNS))
    assert len(rows) == 18
    assert rows[0]["month"] == dt.date(2023, 1, 1) and rows[-1]["month"] == dt.date(2024, 6, 1)
    trailing = [r["ipca_12m"] for r in rows]
    assert trailing[:11] == [None] * 11 and trailing[11:] == [6.17] * 7
    forward = [r["ipca_12m_fwd"] for r in rows]
    assert forward[:6] == [6.17] * 6 and forward[6:] == [None] * 12
    annual = [r["selic_annualized"] for r in rows]
    assert annual[:17] == [10.60] * 17 and annual[17] is None


def test_forecast_vs_actual(models):
    rows = _rows(models.forecast_vs_actual)
    assert len(rows) == 18
    assert [float(r["error"]) for r in rows[:6]] == [1.67] * 6
    assert [float(r["error_pct"]) for r in rows[:6]] == [37.11] * 6
    assert all(r["error"] is None and r["error_pct"] is None for r in rows[6:])


def test_panel_changes(models):
    rows = _rows(marts.present(models.macro_panel, ["economy_id", "month"], marts.PANEL_COLUMNS))
    assert rows[0]["ipca_mom"] is None and all(r["ipca_mom"] == 0.0 for r in rows[1:])
    for col in ("ipca_yoy", "meta_selic_yoy"):
        assert all(r[col] is None for r in rows[:12]) and all(r[col] == 0.0 for r in rows[12:])
    assert rows[0]["usd_brl_mom"] is None and all(r["usd_brl_mom"] == 0.0 for r in rows[1:17])
    assert rows[17]["usd_brl_mom"] is None and rows[17]["usd_brl_yoy"] is None


def test_trend(models):
    rows = _rows(marts.present(models.trend_moving_averages, ["economy_id", "month"], list(marts.TREND_SPEC)))
    assert len(rows) == 18
    for r in rows:
        assert r["meta_selic_ma3"] == r["meta_selic_ma12"] == 10.75
        assert r["ipca_ma6"] == 0.50 and r["usd_brl_ma12"] == 5.0


def test_accuracy(models):
    rows = models.forecast_accuracy.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.year, r.indicator, r.months_scored) == (2023, "ipca_12m", 6)
    assert float(r.mean_abs_error) == 1.67 and float(r.mean_abs_error_pct) == 37.11


def test_single_economy_law(spark):
    obs, _ = fixtures.constant_fixture(spark, economy_id=7)
    keyed = marts.build_panel(marts.build_aligned(obs, ["economy_id"], AS_OF), ["economy_id"]).drop("economy_id")
    unkeyed = marts.build_panel(marts.build_aligned(obs, [], AS_OF), [])
    assert keyed.exceptAll(unkeyed).count() == 0 and unkeyed.exceptAll(keyed).count() == 0


def test_accuracy_zero_forecast(spark):
    scored = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), 0.0, 5.0), (1, dt.date(2020, 2, 1), 4.0, 5.0)],
        "economy_id long, month date, forecast double, actual double",
    ).select("economy_id", "month", F.col("forecast").cast("decimal(12,4)").alias("forecast"),
             F.col("actual").cast("double").alias("actual"))
    month_end = scored.select("economy_id", "month", "forecast")
    aligned = scored.select("economy_id", "month", F.col("actual").alias("ipca_12m_fwd"))
    acc = forecast.forecast_accuracy(forecast.forecast_vs_actual(month_end, aligned, ["economy_id"]),
                                     ["economy_id"]).collect()
    assert len(acc) == 1
    assert acc[0].months_scored == 2
    assert float(acc[0].mean_abs_error) == 3.00 and float(acc[0].mean_abs_error_pct) == 25.00


def test_models_as_sql_views(spark, models):
    names = models.register_views("fixture_")
    assert "fixture_macro_panel" in names
    got = spark.sql("select count(*) as n from fixture_macro_panel where ipca_yoy = 0").collect()[0].n
    assert got == 6
