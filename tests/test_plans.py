"""Physical plans: keyed operators stay distributed, JVM-side and pruned."""

from monthwise.operators import loading
from monthwise.plans import marts
from monthwise.sources.tables import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_panel_has_no_single_partition_exchange_or_python(spark, small_dir):
    aligned = marts.build_aligned(Warehouse(spark, small_dir).observations, marts.ECONOMY, "2026-12-15")
    plan = _plan(marts.build_panel(aligned, marts.ECONOMY))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning(economy_id" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(marts.annualized_overnight_rate(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ingested_at" not in scan and "series_group" not in scan
    assert "PushedFilters" in scan and "selic_diaria" in scan


def test_staging_pushes_the_value_filter(spark, small_dir):
    obs = Warehouse(spark, small_dir).observations
    plan = _plan(marts.staging.stage_series(obs))
    assert "IsNotNull(value)" in plan


def test_load_bounds_the_stored_key_scan_by_date(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    result = loading.load_series(wh.observations, wh.batches)
    plan = _plan(result.inserted)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "observations" in line]
    assert scans and all("obs_date" in s and "GreaterThanOrEqual(obs_date" in s for s in scans)
    assert all("value" not in s.split("ReadSchema")[1] for s in scans)
