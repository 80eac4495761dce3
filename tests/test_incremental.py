"""Incremental panel refresh and refresh on arrival."""

import datetime as dt

from pyspark.sql import functions as F

from monthwise.plans import marts
from monthwise.sources.tables import read_table

CUTOFF = "2026-11-30 23:59:59"


def _months_back(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 - n, 12)
    return dt.date(y, m + 1, d.day)


def _stand_in(spark, data_dir):
    obs = read_table(spark, data_dir, "observations")
    loaded = obs.where(F.col("ingested_at") <= F.lit(CUTOFF).cast("timestamp_ntz"))
    panel = marts.build_panel(marts.build_aligned(loaded, marts.ECONOMY, "2026-11-30"), marts.ECONOMY)
    return marts.present(panel, marts.ECONOMY + ["month"], marts.PANEL_COLUMNS)


def test_refresh_matches_brute_force_and_is_idempotent(spark, small_dir, scratch):
    stored = _stand_in(spark, small_dir)
    # Drop one economy from the stored panel so the "absent economy" rule is exercised.
    absent = stored.agg(F.max("economy_id")).first()[0]
    stored = stored.where(F.col("economy_id") != absent)
    path = f"{scratch}/panel"
    marts.store_panel(stored, path)
    fresh = marts.macro_panel(spark, small_dir)

    old = {(r.economy_id, r.month): r.asDict() for r in stored.collect()}
    new = {(r.economy_id, r.month): r.asDict() for r in fresh.collect()}
    hi = {}
    for (e, m) in old:
        hi[e] = max(hi.get(e, m), m)
    expected = dict(old)
    for (e, m), row in new.items():
        if e not in hi or m > _months_back(hi[e], 13):
            expected[(e, m)] = row

    once = marts.refresh_panel(spark, path, fresh)
    got = {(r.economy_id, r.month): r.asDict() for r in once.collect()}
    assert got == expected
    twice = {(r.economy_id, r.month): r.asDict() for r in marts.refresh_panel(spark, path, fresh).collect()}
    assert twice == expected
