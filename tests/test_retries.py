"""Jobs that stopped half way, and rounding from exact values."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from monthwise.operators import forecast, loading
from monthwise.plans import ingestion
from monthwise.sources import catalog, fetch
from monthwise.sources.tables import Warehouse, existing_folders


def test_percent_error_is_rounded_once(spark):
    month = dt.date(2020, 1, 1)
    expected = spark.createDataFrame([(1, month, "2.0833")], "economy_id int, month date, forecast string")
    expected = expected.withColumn("forecast", F.col("forecast").cast("decimal(12,4)"))
    aligned = spark.createDataFrame([(1, month, 6.51)], "economy_id int, month date, ipca_12m_fwd double")
    assert str(forecast.forecast_vs_actual(expected, aligned, ["economy_id"]).first().error_pct) == "212.48"


def test_folder_of_a_first_write_that_never_finished_counts_as_missing(spark, scratch):
    os.makedirs(f"{scratch}/ledger/_temporary/0")
    assert existing_folders(spark, [f"{scratch}/ledger", f"{scratch}/other"]) == []


def test_retried_daily_run_passes_the_same_gates(spark, small_dir, scratch):
    clean = ingestion.daily_ingestion_run(spark, small_dir, f"{scratch}/clean")
    wh = Warehouse(spark, small_dir)
    inserted = loading.load_series(wh.observations, wh.batches).inserted.drop("run_date")
    inserted.write.parquet(f"{scratch}/retried/observations")
    retried = ingestion.daily_ingestion_run(spark, small_dir, f"{scratch}/retried")
    keys = ["economy_id", "run_date", "source", "gate_passed"]
    assert clean.select(keys).exceptAll(retried.select(keys)).count() == 0


def test_every_catalog_problem_is_reported(spark, scratch):
    rows = [(f"kind{k}", None, "n", "u", "monthly", "juros", "median", "p") for k in range(12)]
    names = "indicator string, code int, full_name string, unit string, frequency string, series_group string, monthly_rule string, publisher string"
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/catalog")
    with pytest.raises(catalog.CatalogError, match=r"\(monthly_rule\) x12.*\(code\) x12"):
        catalog.load_catalog(spark, f"{scratch}/catalog")


def single_items(resource, flt, skip, top):
    """A stand-in survey service with 40 items."""
    import json

    return 200, json.dumps({"value": [{}] * max(0, min(top, 40 - skip))})


def test_survey_chain_has_no_length_limit(spark):
    requests = spark.createDataFrame([(1, 7, "r", "f")], "request_id long, economy_id long, resource string, filter string")
    pages = fetch.fetch_survey_chains(requests, single_items, page_top=1, waits=())
    assert pages.count() == 41
