"""Versions of revised points, worked out by hand, and the laws of the revision load."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from monthwise.plans import ingestion, revisions

DAY, FIRST, SECOND, THIRD = (dt.date(2026, 12, k) for k in (1, 14, 15, 16))


def test_changed_values_become_versions(spark):
    def table(rows):
        return spark.createDataFrame([(s, DAY, v, 1, "ipca", "inflacao", None if x is None else Decimal(x), run) for s, v, x, run in rows], revisions.VERSION)

    known = table([(1, 1, "1.0", None), (2, 1, "2.0", None), (2, 2, None, FIRST), (5, 1, None, None), (6, 1, "6.0", None)])
    delivered = table([(1, None, "1.0", FIRST), (1, None, "1.5", SECOND), (1, None, "1.0", THIRD), (2, None, None, SECOND), (2, None, "2.0", THIRD),
                       (3, None, None, FIRST), (3, None, None, SECOND), (4, None, "4.0", SECOND), (4, None, "4.1", THIRD), (5, None, "0.0", FIRST)])
    found = revisions.new_versions(known, delivered.drop("version")).orderBy("series_id", "version").collect()
    assert [(r["series_id"], r["version"], None if r["value"] is None else float(r["value"]), r["run_date"]) for r in found] == [
        (1, 2, 1.5, SECOND), (1, 3, 1.0, THIRD), (2, 3, 2.0, THIRD), (3, 1, None, FIRST), (4, 1, 4.0, SECOND), (4, 2, 4.1, THIRD), (5, 2, 0.0, FIRST)]


def test_first_versions_are_those_of_the_incremental_load(spark, small_dir, scratch):
    versions = revisions.series_revision_load(spark, small_dir, f"{scratch}/a")
    columns = ["series_id", "obs_date", "economy_id", "indicator", "series_group", "value"]
    loaded = ingestion.series_incremental_load(spark, small_dir, f"{scratch}/b").select(columns)
    first = versions.where("version = 1").select(columns)
    assert first.exceptAll(loaded).count() == 0 == loaded.exceptAll(first).count()
    assert versions.where("version > 1").count() > 0
    per_point = versions.groupBy("series_id", "obs_date").agg(F.count_if("is_current").alias("current"), F.count("*").alias("n"), F.max("version").alias("last"))
    assert per_point.where("current != 1 or n != last").count() == 0
    again = revisions.series_revision_load(spark, small_dir, f"{scratch}/a")
    assert again.exceptAll(versions).count() == 0 == versions.exceptAll(again).count()
