"""Data tests: the suite agrees with each check, and planted faults are caught."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthwise import schemas
from monthwise.operators import quality as q
from monthwise.plans import quality
from monthwise.sources import catalog as catalog_source
from monthwise.sources.tables import Warehouse
from tests import fixtures


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suite_agrees_with_each_check(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    suite = {(r.table_name, r.check_name, r.column_name): r.failures for r in quality.quality_suite(spark, d).collect()}
    assert len(suite) == 33
    for r in quality.not_null_violations(spark, d).collect():
        assert suite[(r.table_name, "not_null", r.column_name)] == r.failures
    dups = {}
    for r in quality.unique_violations(spark, d).collect():
        dups[(r.table_name, r.column_name)] = dups.get((r.table_name, r.column_name), 0) + r.occurrences
    for table, cols in quality.UNIQUE:
        assert suite[(table, "unique", ",".join(cols))] == dups.get((table, ",".join(cols)), 0)
    key_dups = sum(r.occurrences for r in quality.observation_key_duplicates(spark, d).collect())
    assert suite[("observations", "compound_unique", "series_id,obs_date")] == key_dups
    assert suite[("series_staging", "relationships", "indicator")] == quality.orphan_indicators(spark, d).count()
    ranges = quality.range_violations(spark, d).groupBy("table_name", "column_name").count().collect()
    got = {(r.table_name, r.column_name): r["count"] for r in ranges}
    assert suite[("macro_panel", "between", "meta_selic")] == got.get(("macro_panel", "meta_selic"), 0)
    assert suite[("forecast_accuracy", "between", "months_scored")] == got.get(
        ("forecast_accuracy", "months_scored"), 0)
    assert suite[("macro_panel", "negative_policy_rate", "meta_selic")] == \
        quality.negative_policy_rate_months(spark, d).count()


def test_planted_faults_are_caught(spark):
    # Made-up rows with planted faults: a repeated key, an unknown indicator, a NULL value.
    stamp = dt.datetime(2024, 1, 1)
    rows = [(1, 1, "ipca", "inflacao", dt.date(2024, 1, 1), Decimal("0.5"), stamp),
            (1, 1, "ipca", "inflacao", dt.date(2024, 1, 1), Decimal("0.5"), stamp),
            (2, 1, "IPCA", "inflacao", dt.date(2024, 1, 1), Decimal("0.4"), stamp),
            (3, 1, "ipca15", "inflacao", dt.date(2024, 1, 1), None, stamp)]
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    assert [(r.series_id, r.occurrences) for r in q.repeated_keys(obs, ["series_id", "obs_date"]).collect()] == [(1, 2)]
    staged = obs.where(F.col("value").isNotNull())
    assert [r.indicator for r in q.orphans(staged, fixtures.catalog(spark), "indicator").collect()] == ["IPCA"]
    nulls = {r.column_name: r.failures for r in q.null_counts(obs, "observations", ["value", "indicator"]).collect()}
    assert nulls == {"value": 1, "indicator": 0}
    panel = spark.createDataFrame([(1, -0.5), (2, 0.0), (3, 101.0), (4, None)], "economy_id long, meta_selic double")
    summary = q.row_check_summary(panel, "macro_panel", [q.between("meta_selic", 0, 100),
                                                         q.predicate("negative", "meta_selic", F.col("meta_selic") < 0)])
    assert {r.check_name: r.failures for r in summary.collect()} == {"between": 2, "negative": 1}
    labels = spark.createDataFrame([("ipca_12m",), ("IPCA_12M",), (None,)], "indicator string")
    accepted = q.row_check_summary(labels, "t", [q.accepted_values("indicator", ["ipca_12m"])]).collect()
    assert accepted[0].failures == 1


def test_catalog_load_rejects_a_broken_dimension(spark, scratch):
    broken = fixtures.catalog(spark).unionByName(fixtures.catalog(spark).limit(1))
    broken.write.parquet(f"{scratch}/catalog")
    with pytest.raises(catalog_source.CatalogError):
        catalog_source.load_catalog(spark, f"{scratch}/catalog")


def test_catalog_load_from_csv(spark, scratch):
    fixtures.catalog(spark).coalesce(1).write.option("header", True).csv(f"{scratch}/csv")
    loaded = catalog_source.load_catalog(spark, f"{scratch}/csv", fmt="csv")
    assert loaded.schema == schemas.INDICATOR_CATALOG and loaded.count() == 9


def test_unknown_group_is_an_error(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    with pytest.raises(catalog_source.UnknownGroupError):
        catalog_source.series_of_group(wh.observations, wh.registry, wh.catalog, "juros ")
