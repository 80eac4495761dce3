"""Decoding of landed HTTP payloads into typed rows.

Payloads are decoded with ``from_json`` against a declared schema and
flattened with ``inline``; nothing leaves the JVM.  The raw text of every point
is kept next to its typed value, so a contract report can show what arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from monthwise import schemas, settings

# A day/month/year date with one- or two-digit day and month and a four-digit year.
SERIES_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
# A plain decimal number: optional minus, digits, optional dot and digits.
SERIES_VALUE_PATTERN = r"^-?\d+(\.\d+)?\z"
# An ISO calendar date.
SURVEY_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# The start date inside a survey request filter, such as "Data ge '2026-12-04'".
FILTER_START_PATTERN = r"Data ge '(\d{4}-\d{2}-\d{2})'"


def is_json_array(body: Column) -> Column:
    """True when the whole text is one JSON array; neither a truncated one is, nor one with text after it."""
    as_member = F.concat(F.lit('{"body":'), body, F.lit("}"))
    return F.json_array_length(body).isNotNull() & F.json_object_keys(as_member).isNotNull()


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object; neither a truncated one is, nor one with text after it."""
    as_member = F.concat(F.lit('{"body":'), body, F.lit("}"))
    return F.json_object_keys(body).isNotNull() & F.json_object_keys(as_member).isNotNull()


def page_items(body: Column) -> Column:
    """Number of answers on a survey page; NULL unless the body is an object with a ``value`` array."""
    value = F.from_json(body, schemas.SURVEY_PAYLOAD)["value"]
    return F.when(is_json_object(body) & value.isNotNull(), F.size(value))


def body_kind(body: Column) -> Column:
    """Classify a payload text: ``array``, ``null``, ``html``, ``error_object`` or ``truncated``."""
    return (
        F.when(body.isNull(), F.lit("null"))
        .when(is_json_array(body), F.lit("array"))
        .when(F.ltrim(body).startswith("<"), F.lit("html"))
        .when(is_json_object(body), F.lit("error_object"))
        .otherwise(F.lit("truncated"))
    )


def parse_series_date(raw: Column) -> Column:
    """``d/M/yyyy`` text to a date; NULL unless it is a real calendar date.

    Casting text in year-month-day order is many times faster than parsing by a format.
    """
    day_month = F.substring_index(raw, "/", 2)
    ordered = F.concat_ws("-", F.substring_index(raw, "/", -1), F.substring_index(day_month, "/", -1), F.substring_index(day_month, "/", 1))
    return F.when(raw.rlike(SERIES_DATE_PATTERN), ordered.try_cast("date"))


def parse_series_value(raw: Column) -> Column:
    """Plain decimal text to DECIMAL(12,4), rounded half away from zero.

    NULL for text that is not a plain number or does not fit the type.
    """
    return F.when(raw.rlike(SERIES_VALUE_PATTERN), raw.try_cast(schemas.VALUE_TYPE))


def decode_series(batches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per point of each landed series payload.

    A status-200 body that is a JSON array of objects gives one row per element
    (``position`` from 1) with ``raw_date`` and ``raw_value`` as text.  Any
    other body gives one row with NULL ``position`` and error ``bad_body``; an
    empty array gives none.  ``obs_date`` and ``value`` are typed; ``error`` is
    ``bad_date`` for an unreadable date, else ``bad_value`` for an unreadable
    number; a NULL or empty value is not an error.  ``keep`` names batch
    columns carried onto every point.
    """
    keep = keep or ["batch_id", "series_id"]
    # Parsed bodies, dates and values are columns of their own before they are used twice, so that each is read once.
    body, parsed = F.col("body"), F.col("_parsed")
    good = (F.col("http_status") == 200) & ~F.exists(parsed, lambda item: item.isNull()) & is_json_array(body)
    point = "struct<position:int, raw_date:string, raw_value:string>"
    points = F.when(
        good,
        F.transform(parsed, lambda item, i: F.struct(
            (i + 1).cast("int").alias("position"), item["data"].alias("raw_date"), item["valor"].alias("raw_value"))),
    ).otherwise(F.array(F.lit(None).cast(point)))
    read = batches.select(*keep, *[c for c in ("http_status", "body") if c not in keep], F.from_json("body", schemas.SERIES_PAYLOAD).alias("_parsed"))
    exploded = read.select(*keep, F.inline(points))
    empty_value = F.col("raw_value").isNull() | (F.col("raw_value") == "")
    typed = exploded.select(*keep, "position", "raw_date", "raw_value", parse_series_date(F.col("raw_date")).alias("obs_date"),
                            F.when(~empty_value, parse_series_value(F.col("raw_value"))).alias("value"))
    error = (
        F.when(F.col("position").isNull(), F.lit("bad_body"))
        .when(F.col("obs_date").isNull(), F.lit("bad_date"))
        .when(~empty_value & F.col("value").isNull(), F.lit("bad_value"))
    )
    return typed.select(*keep, "position", "raw_date", "raw_value", "obs_date", "value", error.alias("error"))


def decode_survey(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item of each landed survey page.

    A JSON object with a ``value`` array gives one row per item (``position``
    from 1); any other body one row with NULL ``position`` and error
    ``bad_body``; an empty array none.  ``error`` is ``no_date`` for an
    unreadable date, else ``no_median`` for a missing median.
    """
    keep = keep or ["request_id", "economy_id", "page_skip", "attempt"]
    body = F.col("body")
    parsed = F.from_json(body, schemas.SURVEY_PAYLOAD)
    good = parsed.isNotNull() & is_json_object(body) & parsed["value"].isNotNull()
    item_type = ("struct<position:int, Indicador:string, Data:string, Suavizada:string, baseCalculo:string, "
                 "Mediana:string, Media:string, numeroRespondentes:string>")
    items = F.when(
        good,
        F.transform(parsed["value"], lambda item, i: F.struct(
            (i + 1).cast("int").alias("position"), item["Indicador"].alias("Indicador"), item["Data"].alias("Data"),
            item["Suavizada"].alias("Suavizada"), item["baseCalculo"].alias("baseCalculo"),
            item["Mediana"].alias("Mediana"), item["Media"].alias("Media"),
            item["numeroRespondentes"].alias("numeroRespondentes"))),
    ).otherwise(F.array(F.lit(None).cast(item_type)))
    exploded = pages.select(*keep, F.inline(items)).select(
        *keep, "position", "Indicador", "Data", "Suavizada",
        F.col("baseCalculo").try_cast("int").alias("baseCalculo"),
        F.col("Mediana").try_cast("double").alias("Mediana"),
        F.col("Media").try_cast("double").alias("Media"),
        F.col("numeroRespondentes").try_cast("int").alias("numeroRespondentes"))
    data = F.col("Data")
    survey_date = F.when(data.rlike(SURVEY_DATE_PATTERN), F.try_to_date(data, "yyyy-MM-dd"))
    error = (
        F.when(F.col("position").isNull(), F.lit("bad_body"))
        .when(survey_date.isNull(), F.lit("no_date"))
        .when(F.col("Mediana").isNull(), F.lit("no_median"))
    )
    return exploded.select(
        *keep, "position",
        F.col("Indicador").alias("indicador"), F.col("Data").alias("data_text"), survey_date.alias("survey_date"),
        F.col("Suavizada").alias("suavizada"), F.col("baseCalculo").alias("base_calculo"),
        F.col("Mediana").alias("median"), F.col("Media").alias("mean"),
        F.col("numeroRespondentes").alias("respondents"), error.alias("error"),
    )


def filter_start(filter_text: Column) -> Column:
    """The start date a survey request asked for, read from its filter text."""
    return F.try_to_date(F.regexp_extract(filter_text, FILTER_START_PATTERN, 1), "yyyy-MM-dd")


def is_canonical() -> Column:
    """Predicate of a canonical survey answer (needs ``filter_start`` as a column)."""
    return (
        (F.col("indicador") == settings.CANONICAL_SURVEY_INDICATOR)
        & (F.col("suavizada") == settings.CANONICAL_SURVEY_SMOOTHED)
        & (F.col("base_calculo") == settings.CANONICAL_SURVEY_BASE)
        & (F.col("survey_date") >= F.col("filter_start"))
    )


def canonical_answers(decoded: DataFrame) -> DataFrame:
    """Decoded survey items that are canonical: headline index, unsmoothed,
    calculation base 0, dated on or after the request's start date.

    ``decoded`` must carry the page's ``filter_start``.
    """
    return decoded.where(F.col("error").isNull() & is_canonical())
