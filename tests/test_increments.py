"""Partial results of loads against results of the whole table."""

import datetime as dt

from pyspark.sql import functions as F

from monthwise.operators import monthly
from monthwise.operators.partials import monthly_partials, wide_from_partials
from monthwise.plans import increments, ingestion, marts
from monthwise.sources.commits import CommittedTables
from tests.fixtures import observations


def same(left, right):
    return left.exceptAll(right).count() == 0 == right.exceptAll(left).count()


def test_parts_of_a_month_add_up(spark):
    day = dt.date
    rows = [(1, 1, "usd_brl", day(2026, 1, k), v) for k, v in ((2, 5.0001), (5, 5.0002), (6, 4.9), (30, 5.3))]
    rows += [(2, 1, "meta_selic", day(2026, 1, 8), 15.0), (2, 1, "meta_selic", day(2026, 1, 28), 14.75), (3, 2, "other", day(2026, 1, 1), 1.0)]
    whole = observations(spark, rows)
    first = F.col("obs_date").between("2026-01-05", "2026-01-28")
    parts = monthly_partials(whole.where(~first), ["economy_id"]).union(monthly_partials(whole.where(first), ["economy_id"]))
    found = wide_from_partials(parts, ["economy_id"])
    assert same(found, monthly.pivot_monthly(whole, ["economy_id"]))
    row = found.where("economy_id = 1").first()
    assert (float(row["usd_brl"]), float(row["meta_selic"]), row["ipca"]) == (5.050075, 14.75, None)


def test_panel_from_new_points_equals_a_rebuild(spark, small_dir, scratch):
    panel = increments.panel_from_new_points(spark, small_dir, "2026-12-15", f"{scratch}/a")
    loaded = ingestion.series_incremental_load(spark, small_dir, f"{scratch}/b")
    rebuilt = marts.build_panel(marts.build_aligned(loaded, marts.ECONOMY, "2026-12-15"), marts.ECONOMY)
    assert same(panel, marts.present(rebuilt, marts.ECONOMY + ["month"], marts.PANEL_COLUMNS))

    parts = len(CommittedTables(spark, f"{scratch}/a/panel").steps())
    assert same(increments.panel_from_new_points(spark, small_dir, "2026-12-15", f"{scratch}/a"), panel)
    assert len(CommittedTables(spark, f"{scratch}/a/panel").steps()) == parts
    later = marts.build_panel(marts.build_aligned(loaded, marts.ECONOMY, "2027-01-15"), marts.ECONOMY)
    assert same(increments.panel_from_new_points(spark, small_dir, "2027-01-15", f"{scratch}/a"),
                marts.present(later, marts.ECONOMY + ["month"], marts.PANEL_COLUMNS))
