"""Readouts on small tables with results worked out by hand."""

import datetime as dt
import math
import random
from decimal import Decimal

from monthwise import schemas
from monthwise.operators import staging
from monthwise.plans import readouts
from tests import fixtures

DAY = dt.date


def test_cycles_of_a_policy_rate(spark):
    rates = [10, 10, 11, 11, 12, 11, 11, 12]
    points = fixtures.observations(spark, [(1, 7, "meta_selic", DAY(2024, 1, k), v) for k, v in enumerate(rates, 1)] +
                                   [(2, 8, "meta_selic", DAY(2024, 1, k), 5) for k in range(1, 4)])
    found = readouts.rate_cycles(points).orderBy("cycle_no").collect()
    assert [(r.series_id, r.cycle_no, r.economy_id, r.direction, r.first_move.day, r.last_move.day, r.moves, r.rate_before, r.rate_after) for r in found] == [
        (1, 1, 7, "up", 3, 5, 2, 10, 12), (1, 2, 7, "down", 6, 6, 1, 12, 11), (1, 3, 7, "up", 8, 8, 1, 11, 12)]


def test_cash_needs_every_month_and_dollars_the_same_month_a_year_before(spark):
    months = fixtures.months(DAY(2023, 1, 1), 14)
    rows = [(1, 7, "selic_diaria", m.replace(day=d), 1) for m in months for d in (2, 3)]
    rows += [(2, 8, "selic_diaria", m, 1) for m in months if m != DAY(2023, 6, 1)]
    rows += [(3, 7, "usd_brl", months[0], 4), (3, 7, "usd_brl", months[0].replace(day=9), 6), (3, 7, "usd_brl", months[12], 6), (3, 7, "usd_brl", months[13], 9)]
    found = {(r.economy_id, r.month): r for r in readouts.yearly_returns(staging.stage_series(fixtures.observations(spark, rows))).collect()}
    assert found[7, months[10]].cash_12m is None and math.isclose(found[7, months[11]].cash_12m, (1.01 ** 24 - 1) * 100)
    assert all(r.cash_12m is None for (economy, _), r in found.items() if economy == 8)
    assert math.isclose(found[7, months[12]].dollar_12m, 20) and found[7, months[13]].dollar_12m is None


def test_a_week_without_a_survey_ends_a_streak(spark, scratch):
    monday = DAY(2024, 1, 1)
    medians = {0: "4.0", 1: "4.1", 2: "4.2", 3: "4.2", 4: "4.3", 6: "4.4", 7: "4.5", 8: "4.6"}
    rows = [(7, "ipca", "12m", monday + dt.timedelta(7 * k + 2), Decimal(m), None, None, fixtures.STAMP) for k, m in medians.items()]
    rows += [(7, "ipca", "12m", monday, Decimal("9"), None, None, fixtures.STAMP), (7, "ipca", "12m", monday + dt.timedelta(6), None, None, None, fixtures.STAMP)]
    spark.createDataFrame(rows, schemas.FORECAST_SURVEYS).write.parquet(f"{scratch}/forecast_surveys.parquet")
    found = readouts.weekly_survey_readout(spark, scratch).orderBy("week").collect()
    assert [r.week for r in found] == [monday + dt.timedelta(7 * k) for k in medians]
    assert [(r.direction, r.weeks_held) for r in found] == [(None, 0), ("up", 1), ("up", 2), ("stable", 1), ("up", 1), (None, 0), ("up", 1), ("up", 2)]
    assert [r.four_weeks_ago and float(r.four_weeks_ago) for r in found] == [None, None, None, None, 4.0, 4.2, 4.2, 4.3]


def test_standing_among_the_economies_of_a_region(spark):
    month = DAY(2024, 1, 1)
    panel = spark.createDataFrame([(k, month, v, None) for k, v in enumerate([3.0, 5.0, 5.0, 8.0, 2.0, 1.0, None], 1)],
                                  "economy_id long, month date, meta_selic double, ipca_12m double")
    economies = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (5, "A"), (6, None), (7, "a")], "economy_id long, region string")
    found = readouts.standing_among_peers(panel, economies, ("meta_selic", "ipca_12m")).orderBy("economy_id").collect()
    assert [(r.economy_id, r.n_economies, r.region_median, r.gap, r.position) for r in found] == [
        (1, 4, 5.0, -2.0, 4), (2, 4, 5.0, 0.0, 2), (3, 4, 5.0, 0.0, 2), (4, 4, 5.0, 3.0, 1), (5, 1, 2.0, 0.0, 1)]


def test_a_follower_that_repeats_its_leader_is_found_at_its_lag(spark):
    draw = random.Random(3)
    months = [m for k, m in enumerate(fixtures.months(DAY(2020, 1, 1), 40)) if k != 17]
    value = {m: draw.random() for m in fixtures.months(DAY(2019, 1, 1), 60)}
    shifted = dict(zip(fixtures.months(DAY(2019, 4, 1), 60), value.values()))
    panel = spark.createDataFrame([(7, m, value[m], shifted[m], 2.5) for m in months], "economy_id long, month date, a double, b double, c double")
    found = {(r.leader, r.follower, r.lag): r for r in readouts.lead_lag(panel, ("a", "b", "c"), 5).collect()}
    assert len(found) == 36
    assert (found["a", "b", 3].correlation, found["a", "b", 3].n_pairs) == (1.0, 35)
    assert found["a", "b", 0].correlation == found["b", "a", 0].correlation and abs(found["a", "b", 2].correlation) < 0.9
    assert found["a", "c", 0].correlation is None
