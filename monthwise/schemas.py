"""Declared schemas of the warehouse tables and of the landed payloads.

Every input is read with one of these schemas, so a file with a drifted type
fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

VALUE_TYPE = T.DecimalType(12, 4)

INDICATOR_CATALOG = T.StructType([
    T.StructField("indicator", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("series_group", T.StringType()),
    T.StructField("monthly_rule", T.StringType()),
    T.StructField("publisher", T.StringType()),
])

ECONOMIES = T.StructType([
    T.StructField("economy_id", T.LongType()),
    T.StructField("economy_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("reporting_since", T.IntegerType()),
])

SERIES_REGISTRY = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("economy_id", T.LongType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("series_group", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("economy_id", T.LongType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("series_group", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SERIES_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("economy_id", T.LongType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("series_group", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

FORECAST_SURVEYS = T.StructType([
    T.StructField("economy_id", T.LongType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("horizon", T.StringType()),
    T.StructField("survey_date", T.DateType()),
    T.StructField("median", VALUE_TYPE),
    T.StructField("mean", VALUE_TYPE),
    T.StructField("respondents", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SURVEY_PAGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("economy_id", T.LongType()),
    T.StructField("resource", T.StringType()),
    T.StructField("filter", T.StringType()),
    T.StructField("page_skip", T.IntegerType()),
    T.StructField("page_top", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "indicator_catalog": INDICATOR_CATALOG,
    "economies": ECONOMIES,
    "series_registry": SERIES_REGISTRY,
    "observations": OBSERVATIONS,
    "series_batches": SERIES_BATCHES,
    "forecast_surveys": FORECAST_SURVEYS,
    "survey_pages": SURVEY_PAGES,
}

# A series payload: a JSON array of {data, valor}; both read as text so the raw
# value survives for the contract report.
SERIES_PAYLOAD = T.ArrayType(T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("valor", T.StringType()),
]))

# A survey page: {"value": [items]}.  Every field is read as text and typed
# afterwards, so one item with a number written as a string cannot turn the
# whole page into a parse failure.
SURVEY_ITEM = T.StructType([
    T.StructField("Indicador", T.StringType()),
    T.StructField("Data", T.StringType()),
    T.StructField("Suavizada", T.StringType()),
    T.StructField("baseCalculo", T.StringType()),
    T.StructField("Mediana", T.StringType()),
    T.StructField("Media", T.StringType()),
    T.StructField("numeroRespondentes", T.StringType()),
])
SURVEY_PAYLOAD = T.StructType([T.StructField("value", T.ArrayType(SURVEY_ITEM))])

# Stored-table column orders.
OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]
SURVEY_COLUMNS = [f.name for f in FORECAST_SURVEYS.fields]
