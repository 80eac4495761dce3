"""Loads: first write wins, replays insert nothing, restarts equal clean loads."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from monthwise import schemas
from monthwise.operators import loading, quality
from monthwise.plans import ingestion
from monthwise.sources.tables import read_table
from tests.test_decode import RUN

KEY = ["series_id", "obs_date"]


def _stored(spark, rows):
    return spark.createDataFrame(
        [(sid, 1, "ipca", "inflacao", d, None if v is None else Decimal(v), RUN) for sid, d, v in rows],
        schemas.OBSERVATIONS)


def _batch(spark, rows):
    return spark.createDataFrame(
        [(bid, sid, 1, "ipca", "inflacao", dt.date(2020, 1, 1), dt.date(2020, 12, 31), req, att, 200, body, landed)
         for bid, sid, req, att, body, landed in rows], schemas.SERIES_BATCHES)


def test_stored_null_stays_and_is_counted_as_sent(spark):
    stored = _stored(spark, [(7, dt.date(2020, 2, 1), None)])
    batch = _batch(spark, [(1, 7, RUN, 1, '[{"data":"01/02/2020","valor":"4.31"}]', RUN)])
    result = loading.load_series(stored, batch)
    assert result.inserted.count() == 0
    report = result.report.collect()[0]
    assert (report.rows_sent, report.rows_inserted, report.accepted) == (1, 0, True)


def test_first_arrival_wins_and_duplicates_in_a_body_count_once(spark):
    stored = _stored(spark, [])
    later = RUN + dt.timedelta(minutes=5)
    batch = _batch(spark, [
        (2, 7, RUN, 1, '[{"data":"01/02/2020","valor":"2"},{"data":"01/02/2020","valor":"3"}]', later),
        (1, 8, RUN, 1, '[{"data":"01/02/2020","valor":"9"}]', RUN),
        (3, 7, RUN + dt.timedelta(days=1), 1, '[{"data":"01/02/2020","valor":"5"}]', RUN),
    ])
    rows = {(r.series_id, r.obs_date): r.value for r in loading.load_series(stored, batch).inserted.collect()}
    assert rows == {(7, dt.date(2020, 2, 1)): Decimal("2.0000"), (8, dt.date(2020, 2, 1)): Decimal("9.0000")}


def test_only_the_highest_attempt_counts(spark):
    stored = _stored(spark, [])
    batch = _batch(spark, [(1, 7, RUN, 1, "<html>", RUN), (2, 7, RUN, 2, '[{"data":"01/02/2020","valor":"1"}]', RUN)])
    result = loading.load_series(stored, batch)
    assert result.violations.count() == 0 and result.inserted.count() == 1


def test_a_bad_point_rejects_its_whole_unit(spark):
    stored = _stored(spark, [])
    # A made-up bad value inside an otherwise good payload.
    batch = _batch(spark, [(1, 7, RUN, 1, '[{"data":"01/02/2020","valor":"1"},{"data":"01/03/2020","valor":"n/a"}]',
                            RUN)])
    result = loading.load_series(stored, batch)
    assert result.inserted.count() == 0
    report = result.report.collect()[0]
    assert (report.rows_sent, report.accepted) == (0, False)


def test_replay_inserts_nothing(spark, small_dir, scratch):
    batches = read_table(spark, small_dir, "series_batches")
    first = ingestion.load_series_into(spark, small_dir, batches, f"{scratch}/a")
    assert first.result.inserted.count() > 0
    again = ingestion.load_series_into(spark, small_dir, batches, f"{scratch}/b", extra_stored=[f"{scratch}/a"])
    assert spark.read.parquet(f"{scratch}/b").count() == 0
    assert quality.repeated_keys(again.table, KEY).count() == 0


def test_restart_after_partial_append_equals_clean_load(spark, small_dir, scratch):
    batches = read_table(spark, small_dir, "series_batches")
    clean = ingestion.load_series_into(spark, small_dir, batches, f"{scratch}/clean").table
    inserted = loading.load_series(read_table(spark, small_dir, "observations"), batches).inserted
    inserted.where(F.col("series_id") % 3 == 0).drop("run_date").write.parquet(f"{scratch}/partial")
    replayed = ingestion.load_series_into(spark, small_dir, batches, f"{scratch}/rest",
                                          extra_stored=[f"{scratch}/partial"]).table
    cols = ["series_id", "economy_id", "indicator", "series_group", "obs_date", "value"]
    assert replayed.select(cols).exceptAll(clean.select(cols)).count() == 0
    assert clean.select(cols).exceptAll(replayed.select(cols)).count() == 0


def test_survey_replay_inserts_nothing(spark, small_dir, scratch):
    pages = read_table(spark, small_dir, "survey_pages")
    first = ingestion.load_surveys_into(spark, small_dir, pages, f"{scratch}/a")
    again = ingestion.load_surveys_into(spark, small_dir, pages, f"{scratch}/b", extra_stored=[f"{scratch}/a"])
    assert first.result.inserted.count() > 0 and spark.read.parquet(f"{scratch}/b").count() == 0
    keys = ["economy_id", "indicator", "horizon", "survey_date"]
    assert quality.repeated_keys(again.table, keys).count() == 0


def test_gate_fails_without_rows_or_with_an_empty_group(spark):
    registry = spark.createDataFrame(
        [(1, 1, "ipca", "inflacao", "monthly", True, RUN), (2, 1, "usd_brl", "cambio", "daily", True, RUN)],
        schemas.SERIES_REGISTRY)
    stored = _stored(spark, [(1, dt.date(2020, 1, 1), "0.5")])
    batch = _batch(spark, [(1, 1, RUN, 1, "[]", RUN)])
    result = loading.load_series(stored, batch)
    gate = ingestion.quality_gate(result.report, result.inserted, stored, registry).collect()[0]
    assert gate.series_sent == 0 and gate.empty_groups == ["cambio"] and gate.passed is False


def test_freshness_grades(spark):
    now = dt.datetime(2026, 12, 12, 12, 0, 0)
    df = spark.createDataFrame([(now - dt.timedelta(hours=h),) for h in (36, 37, 72, 73)] + [(None,)],
                               "newest timestamp_ntz")
    age, status = quality.freshness(F.col("newest"), F.lit(now).cast("timestamp_ntz"), 36, 72)
    assert [r.s for r in df.select(status.alias("s")).collect()] == ["pass", "warn", "warn", "error", "error"]


def test_ignored_revisions_match_a_brute_force_scan(spark, small_dir):
    obs = read_table(spark, small_dir, "observations")
    batches = read_table(spark, small_dir, "series_batches")
    got = {(r.series_id, r.obs_date, r.batch_id, r.position) for r in ingestion.revisions_of(obs, batches).collect()}
    stored = {(r.series_id, r.obs_date): r.value for r in obs.collect()}
    sent = loading.load_series(obs, batches).sent.collect()
    expected = {(p.series_id, p.obs_date, p.batch_id, p.position) for p in sent
                if (p.series_id, p.obs_date) in stored and stored[(p.series_id, p.obs_date)] != p.value}
    assert got == expected


def test_revision_of_a_stored_null_is_reported(spark):
    stored = _stored(spark, [(7, dt.date(2020, 2, 1), None), (8, dt.date(2020, 2, 1), "1")])
    batch = _batch(spark, [(1, 7, RUN, 1, '[{"data":"01/02/2020","valor":"4.31"}]', RUN),
                           (2, 8, RUN, 1, '[{"data":"01/02/2020","valor":"1.0000"}]', RUN)])
    rows = ingestion.revisions_of(stored, batch).collect()
    assert [(r.series_id, r.stored_value, r.landed_value) for r in rows] == [(7, None, Decimal("4.3100"))]


def test_unit_with_only_empty_payloads_is_reported(spark):
    stored = _stored(spark, [])
    batch = _batch(spark, [(1, 7, RUN, 1, "[]", RUN)])
    report = loading.load_series(stored, batch).report.collect()
    assert [(r.rows_sent, r.rows_inserted, r.accepted) for r in report] == [(0, 0, True)]


def test_retrying_a_load_into_the_same_folder_appends_nothing_twice(spark, small_dir, scratch):
    batches = read_table(spark, small_dir, "series_batches")
    first = ingestion.load_series_into(spark, small_dir, batches, f"{scratch}/obs")
    n = spark.read.parquet(f"{scratch}/obs").count()
    again = ingestion.load_series_into(spark, small_dir, batches, f"{scratch}/obs")
    assert spark.read.parquet(f"{scratch}/obs").count() == n
    assert again.table.count() == first.table.count()
    assert quality.repeated_keys(again.table, KEY).count() == 0


def test_refresh_signals_are_emitted_once(spark, scratch):
    signals = spark.createDataFrame([(1, dt.date(2026, 12, 14)), (2, dt.date(2026, 12, 15))],
                                    "economy_id long, run_date date")
    ingestion.emit_signals(spark, signals, f"{scratch}/signals")
    ingestion.emit_signals(spark, signals, f"{scratch}/signals")
    assert spark.read.parquet(f"{scratch}/signals").count() == 2


def test_a_backfill_does_not_widen_the_keys_read_for_others(spark):
    day = dt.date
    new = [(1, day(2026, 3, 2)), (2, day(2026, 3, 1)), (3, day(2026, 3, 2)), (9, day(1999, 1, 4)), (9, day(2026, 3, 2)), (None, day(2026, 3, 2)), (4, None)]
    old = [(1, day(2026, 3, 2)), (2, day(2010, 5, 5)), (9, day(2010, 5, 5)), (9, day(1999, 1, 4)), (3, day(2026, 2, 1)), (8, day(2026, 3, 2))]
    candidates, stored = (spark.createDataFrame(rows, "series_id long, obs_date date") for rows in (new, old))
    read = stored.where(loading.near_candidates(candidates, KEY, "obs_date")).collect()
    assert sorted(map(tuple, read)) == [(1, day(2026, 3, 2)), (9, day(1999, 1, 4)), (9, day(2010, 5, 5))]
    absent = loading.absent_keys(candidates, stored, KEY, "obs_date").collect()
    assert {tuple(row) for row in absent} == set(new) - set(old)
    assert loading.absent_keys(candidates.limit(0), stored, KEY, "obs_date").count() == 0


def test_a_whole_history_inserts_only_absent_points(spark):
    stored = _stored(spark, [(7, dt.date(2020, 2, 1), None), (7, dt.date(2020, 3, 1), "2"), (8, dt.date(2020, 4, 1), "3")])
    body = '[{"data":"01/02/2020","valor":"1"},{"data":"01/03/2020","valor":"1"},{"data":"1/4/2020","valor":"1"},{"data":"1/4/2020","valor":"5"}]'
    result = loading.load_series(stored, _batch(spark, [(1, 7, RUN, 1, body, RUN)]), whole_history=True)
    assert [(r.series_id, r.obs_date, r.value) for r in result.inserted.collect()] == [(7, dt.date(2020, 4, 1), Decimal("1.0000"))]
    assert [(r.rows_sent, r.rows_inserted) for r in result.report.collect()] == [(4, 1)]
