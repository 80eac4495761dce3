"""Payload decoding, request windows and contract checks."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from monthwise import schemas
from monthwise.operators import loading
from monthwise.sources import payloads

RUN = dt.datetime(2026, 12, 14, 10, 0, 0)


def batches(spark, bodies, status=200, series_id=433, indicator="ipca"):
    rows = [(i + 1, series_id, 1, indicator, "inflacao", dt.date(2020, 1, 1), dt.date(2020, 12, 31), RUN, 1,
             status, body, RUN + dt.timedelta(seconds=i)) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.SERIES_BATCHES)


def test_decode_day_first_dates_and_values(spark):
    b = batches(spark, ['[{"data":"03/07/2019","valor":"-1.25"},{"data":"9/11/2019","valor":"12"}]'])
    rows = payloads.decode_series(b).orderBy("position").collect()
    assert [(r.obs_date, r.value, r.error) for r in rows] == [
        (dt.date(2019, 7, 3), Decimal("-1.2500"), None), (dt.date(2019, 11, 9), Decimal("12.0000"), None)]


def test_decode_empty_value_and_empty_payload(spark):
    b = batches(spark, ['[{"data":"17/05/2018","valor":""}]', "[]"])
    rows = payloads.decode_series(b).collect()
    assert [(r.obs_date, r.value, r.error) for r in rows] == [(dt.date(2018, 5, 17), None, None)]


def test_malformed_bodies_and_values_are_errors(spark):
    # Deliberately broken payloads, made up for the test.
    bodies = ["[null]", '[{"data":"03/07/2019","valor":"1"}] and more', '[{"data":"03/07/2019","valor":"1"}]]',
              '[{"data":"03/07/2019","valor":"1\\n"}]']
    rows = payloads.decode_series(batches(spark, bodies)).orderBy("batch_id").collect()
    assert [r.error for r in rows] == ["bad_body", "bad_body", "bad_body", "bad_value"]


def test_array_with_an_error_status_is_a_truncated_answer(spark):
    failed = loading.failed_fetches(batches(spark, ["[]"], status=500)).collect()
    assert [(r.last_status, r.last_body_kind) for r in failed] == [(500, "truncated")]


def test_decode_rounds_to_four_places(spark):
    b = batches(spark, ['[{"data":"1/2/2020","valor":"0.043739"}]'])
    row = payloads.decode_series(b).collect()[0]
    assert row.value == Decimal("0.0437") and row.obs_date == dt.date(2020, 2, 1)


def test_bad_points_and_bodies_are_all_reported(spark):
    # Deliberately broken payloads, made up for the test.
    bodies = ['[{"data":"31/02/2020","valor":"1"},{"data":"01/02/2020","valor":"4,31"},'
              '{"data":"02/02/2020","valor":"NaN"},{"data":"2020-02-03","valor":"1e400"},'
              '{"data":"04/02/2020","valor":"-"}]',
              "<html>bad gateway</html>", '{"error":"x"}', '[{"data":"01/01/2020","valor":"1"}', None]
    b = batches(spark, bodies)
    counted = loading.counted_batches(b.withColumn("window_start", F.date_add("window_start", F.col("batch_id").cast("int"))))
    violations = loading.series_violations(loading.decode_counted_series(counted))
    got = sorted((r.batch_id, r.position, r.failure, r.raw_text) for r in violations.collect())
    assert got == [
        (1, 1, "bad_date", "31/02/2020"), (1, 2, "bad_value", "4,31"), (1, 3, "bad_value", "NaN"),
        (1, 4, "bad_date", "2020-02-03"), (1, 5, "bad_value", "-"),
        (2, None, "bad_body", None), (3, None, "bad_body", None), (4, None, "bad_body", None),
        (5, None, "bad_body", None)]


def test_bad_code_and_missing_indicator(spark):
    rows = [(1, 0, 1, "ipca", "inflacao", dt.date(2020, 1, 1), dt.date(2020, 1, 31), RUN, 1, 200,
             '[{"data":"01/01/2020","valor":"1"}]', RUN),
            (2, 5, 1, None, "inflacao", dt.date(2020, 1, 1), dt.date(2020, 1, 31), RUN, 1, 200,
             '[{"data":"01/01/2020","valor":"1"}]', RUN)]
    b = spark.createDataFrame(rows, schemas.SERIES_BATCHES)
    violations = loading.series_violations(loading.decode_counted_series(loading.counted_batches(b)))
    assert sorted((r.batch_id, r.failure) for r in violations.collect()) == [(1, "bad_code"), (2, "no_indicator")]


def test_valid_batch_with_null_value_passes(spark):
    b = batches(spark, ['[{"data":"01/01/2020","valor":"0.5"},{"data":"01/02/2020","valor":null}]'])
    violations = loading.series_violations(loading.decode_counted_series(loading.counted_batches(b)))
    assert violations.count() == 0


def test_body_kinds(spark):
    df = spark.createDataFrame([("[]",), (None,), ("<html>",), ('{"erro":1}',), ('[{"a":1}',)], "body string")
    assert [r.k for r in df.select(payloads.body_kind(F.col("body")).alias("k")).collect()] == [
        "array", "null", "html", "error_object", "truncated"]


def _page(rid, economy, body, skip=0, attempt=1, flt="Indicador eq 'IPCA' and Data ge '2020-01-01'"):
    return (rid, economy, "Inflation12M", flt, skip, 1000, RUN, attempt, 200, body)


def test_canonical_filter_keeps_base_zero(spark):
    items = ('{"value":[{"Indicador":"IPCA","Data":"2020-01-03","Suavizada":"N","baseCalculo":0,"Mediana":4.5},'
             '{"Indicador":"IPCA","Data":"2020-01-03","Suavizada":"N","baseCalculo":1,"Mediana":4.6},'
             '{"Indicador":"IPCA","Data":"2019-12-27","Suavizada":"N","baseCalculo":0,"Mediana":4.4}]}')
    pages = spark.createDataFrame([_page(1, 1, items)], schemas.SURVEY_PAGES)
    decoded = loading.decode_counted_survey(loading.counted_pages(pages))
    kept = payloads.canonical_answers(decoded).collect()
    assert [(r.survey_date, r.median) for r in kept] == [(dt.date(2020, 1, 3), 4.5)]


def test_page_chain_of_exactly_two_thousand(spark):
    item = '{"Indicador":"IPCA","Data":"2020-01-03","Suavizada":"N","baseCalculo":0,"Mediana":4.5}'
    full = '{"value":[' + ",".join([item] * 1000) + "]}"
    pages = spark.createDataFrame([_page(1, 1, full, 0), _page(2, 1, full, 1000), _page(3, 1, '{"value":[]}', 2000)],
                                  schemas.SURVEY_PAGES)
    chain = loading.page_chains(pages).collect()[0]
    assert (chain.pages, chain.items, chain.last_skip, chain.complete) == (3, 2000, 2000, True)
    broken = spark.createDataFrame([_page(1, 1, full, 0), _page(3, 1, '{"value":[]}', 2000)], schemas.SURVEY_PAGES)
    assert loading.page_chains(broken).collect()[0].complete is False


def test_survey_page_with_text_after_the_object_is_bad(spark):
    # Deliberately broken pages, made up for the test.
    bodies = ['{"value": []} <html>', '{"value": []}{}', '{"value": []', '{"value": [{"Data": "2026-12-04", "Mediana": 4.5}]}\n']
    pages = spark.createDataFrame([(k, 1, 0, 1, body) for k, body in enumerate(bodies)],
                                  "request_id long, economy_id long, page_skip int, attempt int, body string")
    rows = payloads.decode_survey(pages).orderBy("request_id").collect()
    assert [(r.position, r.error) for r in rows] == [(None, "bad_body")] * 3 + [(1, None)]
