"""Fetches that fail, stop and go on, against a source made up for the test."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from monthwise import schemas
from monthwise.sources.commits import CommittedTables
from monthwise.plans import resumable
from monthwise.sources import fetch

AS_OF = "2026-12-15"
REGISTRY = [(1, 7, "ipca", "inflacao"), (2, 7, "igpm", "inflacao"), (3, 7, "usd_brl", "cambio"), (4, 8, "ipca", "inflacao")]


@pytest.fixture()
def tables(spark):
    registry = spark.createDataFrame([(*row, "monthly", True, dt.datetime(2020, 1, 1)) for row in REGISTRY], "series_id long, economy_id long, "
                                     "indicator string, series_group string, frequency string, active boolean, added_at timestamp_ntz")
    stored = spark.createDataFrame([(row[0], row[1], row[2], row[3], dt.date(2026, 11, 1), None, None) for row in REGISTRY], schemas.OBSERVATIONS)
    return stored, registry


def flaky(failures, clock=dt.datetime.now, attempts=3):
    """A source that fails the first attempts at each series, then gives one point."""

    def ask(requests):
        calls = Counter()

        def answer(series_id, start, end, asked=0):
            calls[series_id] += 1
            if asked + calls[series_id] <= failures.get(series_id, 0):
                return 500, None
            return 200, json.dumps([{"data": "01/12/2026", "valor": f"{series_id}.5"}])

        context = ("asked",) if "asked" in requests.columns else ()
        return fetch.fetch_series_windows(requests, answer, attempts, (), clock=clock, context=context)

    return ask


def new_points(spark, work):
    rows = CommittedTables(spark, work).read("observations").where(F.col("value").isNotNull()).collect()
    return sorted((r["series_id"], float(r["value"])) for r in rows)


def test_a_group_waits_for_its_open_requests(spark, tables, scratch):
    assert resumable.series_sitting(*tables, flaky({1: 1, 2: 4}), scratch, AS_OF, 1) == 1
    assert new_points(spark, scratch) == [(3, 3.5), (4, 4.5)]
    assert resumable.series_sitting(*tables, flaky({1: 1, 2: 4}), scratch, AS_OF, 2) == 0
    assert new_points(spark, scratch) == [(1, 1.5), (2, 2.5), (3, 3.5), (4, 4.5)]
    rows = resumable.series_outcome(spark, scratch).orderBy("series_id").collect()
    assert [(r["attempts"], r["delivered_in"], r["loaded_in"], r["points"], r["inserted"]) for r in rows] == [
        (2, 1, 2, 1, 1), (5, 2, 2, 1, 1), (1, 1, 1, 1, 1), (1, 1, 1, 1, 1)]


def test_a_stopped_sitting_asks_for_the_rest_only(spark, tables, scratch):
    asked = []

    def stops(requests):
        ids = sorted(r["series_id"] for r in requests.select("series_id").collect())
        if len(asked) == 2:
            asked.append([])
            raise ConnectionError("the network is gone")
        asked.append(ids)
        return flaky({})(requests)

    with pytest.raises(ConnectionError):
        resumable.series_sitting(*tables, stops, scratch, AS_OF, 1, portions=4)
    assert resumable.series_sitting(*tables, stops, scratch, AS_OF, 1, portions=4) == 0
    assert sorted(sum(asked, [])) == [1, 2, 3, 4]
    assert len(new_points(spark, scratch)) == 4
    assert resumable.series_sitting(*tables, stops, scratch, AS_OF, 1, portions=4) == 0 and len(asked) == 5


class Midnight:
    """A clock that passes midnight between the first and the second attempt."""

    def __init__(self):
        self.reads = 0

    def __call__(self):
        self.reads += 1
        return dt.datetime(2026, 12, 15, 23, 59) + dt.timedelta(minutes=self.reads)


def answers(count):
    return [{"Indicador": "IPCA", "Data": f"2026-{1 + k // 28:02}-{1 + k % 28:02}", "Suavizada": "N", "baseCalculo": 0, "Mediana": 4.5} for k in range(count)]


def test_survey_chains_go_on_where_they_broke(spark, scratch):
    economies = spark.createDataFrame([(1,), (2,), (3,)], "economy_id long")
    stored = spark.createDataFrame([], schemas.FORECAST_SURVEYS)
    held = {1: answers(4), 2: answers(5), 3: answers(1)}
    held[3][0]["Mediana"] = None

    def ask(requests):
        calls = Counter()

        def page(resource, condition, skip, top, economy_id, page_skip, asked):
            calls[economy_id, skip] += 1
            if (asked if skip == page_skip else 0) + calls[economy_id, skip] <= (4 if (economy_id, skip) == (2, 2) else 0):
                return 200, "{}"
            return 200, json.dumps({"value": held[economy_id][skip:skip + top]})

        return fetch.fetch_survey_chains(requests, page, 2, 3, (), context=("economy_id", "page_skip", "asked"))

    assert resumable.survey_sitting(stored, economies, ask, scratch, AS_OF, 1, page_top=2) == 1
    assert resumable.survey_sitting(stored, economies, ask, scratch, AS_OF, 2, page_top=2) == 0
    rows = resumable.survey_outcome(spark, scratch).orderBy("economy_id", "page_skip").collect()
    assert [tuple(r) for r in rows] == [(1, 0, 1, 1, 1, 2, 2), (1, 2, 1, 1, 1, 2, 2), (1, 4, 1, 1, 1, 0, 0),
                                        (2, 0, 1, 1, 2, 2, 2), (2, 2, 5, 2, 2, 2, 2), (2, 4, 1, 2, 2, 1, 1), (3, 0, 1, 1, None, 1, 0)]


def test_parts_without_a_record_do_not_count(spark, scratch):
    tables = CommittedTables(spark, scratch)
    rows = spark.range(3)
    rows.write.parquet(f"{scratch}/numbers/0.first.lost")
    assert tables.read("numbers") is None and tables.read("numbers", rows.schema).count() == 0
    for _ in range(2):
        tables.commit("first", numbers=rows, others=rows)
    tables.commit("second", numbers=spark.range(5))
    assert tables.read("numbers").count() == 8 and tables.newest("numbers").count() == 5 and tables.newest("others").count() == 3
