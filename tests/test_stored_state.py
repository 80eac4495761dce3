"""What a load wrote is there for the jobs after it."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthwise.operators import loading
from monthwise.plans import ingestion, marts, quality
from monthwise.sources.commits import CommittedTables
from monthwise.sources.tables import Warehouse


def test_loaded_rows_reach_the_transform_and_the_next_load(spark, small_dir, scratch):
    table = ingestion.series_incremental_load(spark, small_dir, f"{scratch}/loads")
    wh = Warehouse(spark, small_dir, f"{scratch}/loads")
    assert wh.observations.count() == table.count() > Warehouse(spark, small_dir).observations.count()
    assert loading.load_series(wh.observations, wh.batches).inserted.count() == 0

    report = quality.transform_run(spark, small_dir, "2026-12-15", f"{scratch}/marts", f"{scratch}/loads")
    expected = marts.build_aligned(table, marts.ECONOMY, "2026-12-15").count()
    assert report.where("model = 'aligned_monthly'").first()["rows"] == expected
    failed = CommittedTables(spark, f"{scratch}/marts").newest("failed_tests")
    assert failed.agg(F.coalesce(F.sum("failures"), F.lit(0))).first()[0] == report.agg(F.sum("failures")).first()[0]


def test_a_load_writes_its_report_violations_and_unread_bodies(spark, small_dir, scratch):
    for _ in range(2):
        ingestion.series_incremental_load(spark, small_dir, scratch)
    written = CommittedTables(spark, scratch)
    inserted = written.read("observations").count()
    report = written.read("observations_report")
    assert report.count() == report.select(loading.SERIES_UNIT).distinct().count()
    assert report.agg(F.sum("rows_inserted")).first()[0] == inserted
    violations = written.read("observations_violations")
    assert violations.count() == ingestion.series_contract_violations(spark, small_dir).count()
    unread = violations.where("failure = 'bad_body'").select("batch_id").distinct().count()
    assert written.read("observations_quarantine").count() == unread


def test_marts_are_written_as_tables(spark, small_dir, scratch):
    for job in (marts.macro_panel, marts.trend_moving_averages, marts.forecast_accuracy):
        returned = job(spark, small_dir, "2026-12-15", scratch)
        assert returned.count() == CommittedTables(spark, scratch).newest(job.__name__).count() > 0


def test_a_mart_stays_readable_when_its_rebuild_fails(spark, scratch):
    mart = spark.createDataFrame([(1, 2.0), (2, 3.0)], "economy_id long, ipca double")
    marts.publish(mart, "macro_panel", scratch, ["economy_id"])
    failing = mart.withColumn("ipca", F.when(F.col("economy_id") == 2, F.raise_error(F.lit("lost"))).otherwise(9.0))
    with pytest.raises(Exception, match="lost"):
        marts.publish(failing, "macro_panel", scratch, ["economy_id"])
    tables = CommittedTables(spark, scratch)
    assert [r["ipca"] for r in tables.newest("macro_panel").orderBy("economy_id").collect()] == [2.0, 3.0]
    marts.publish(mart.limit(0), "macro_panel", scratch, ["economy_id"])
    assert tables.newest("macro_panel").count() == 0


def test_marts_count_loaded_rows(spark, small_dir, scratch):
    point = Warehouse(spark, small_dir).observations.where("indicator = 'meta_selic'").limit(1)
    new = point.withColumns({"economy_id": F.lit(-5).cast("long"), "obs_date": F.lit(dt.date(2026, 11, 3)),
                             "value": F.lit(Decimal("7.25")).cast("decimal(12,4)")})
    CommittedTables(spark, scratch).commit("load", observations=new)
    own = [marts.macro_panel(spark, small_dir, "2026-12-15", loads_dir=folder).where("economy_id = -5").collect() for folder in (None, scratch)]
    assert own[0] == [] and [(r["month"], r["meta_selic"]) for r in own[1]] == [(dt.date(2026, 11, 1), 7.25)]
