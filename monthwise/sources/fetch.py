"""Fetching request windows and survey page chains on executors.

The HTTP call itself is an injected function, so the same plan runs against the
live services, a recorded archive or a test double.  Requests are spread over
at most ``max_parallel`` tasks (to cap the load put on the service) and run
with ``mapInPandas``; each attempt becomes one output row in the landed-payload
layout, so the decoders, contract checks and loads downstream see exactly
what arrived, retries included.

Series fetch function: ``fetch(series_id, start_text, end_text) -> (status, body)``
with dates as ``dd/MM/yyyy``.  Survey fetch function:
``fetch(resource, filter_text, skip, top) -> (status, body)``.  Request columns
named in ``context`` are passed on to either by name.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from monthwise import schemas, settings

SERIES_ATTEMPT_SCHEMA = ("series_id long, economy_id long, indicator string, series_group string, "
                         "window_start date, window_end date, requested_at timestamp_ntz, attempt int, "
                         "http_status int, body string, landed_at timestamp_ntz")
SURVEY_PAGE_SCHEMA = ("economy_id long, resource string, filter string, page_skip int, "
                      "page_top int, requested_at timestamp_ntz, attempt int, http_status int, body string")


def survey_filter(start_date: Column) -> Column:
    """The survey request predicate: headline index, unsmoothed, base 0, from ``start_date``."""
    return F.concat(
        F.lit(f"Indicador eq '{settings.CANONICAL_SURVEY_INDICATOR}' and Suavizada eq "
              f"'{settings.CANONICAL_SURVEY_SMOOTHED}' and baseCalculo eq {settings.CANONICAL_SURVEY_BASE} "
              f"and Data ge '"),
        F.date_format(start_date, "yyyy-MM-dd"), F.lit("'"))


def _is_json_array(body) -> bool:
    try:
        return isinstance(json.loads(body), list)
    except (TypeError, ValueError):
        return False


def _page_items(body) -> int | None:
    try:
        value = json.loads(body).get("value")
    except (TypeError, ValueError, AttributeError):
        return None
    return len(value) if isinstance(value, list) else None


def _call(fetch, args, context, clock):
    started = clock()
    try:
        status, body = fetch(*args, **context)
    except Exception as exc:
        status, body = 599, f"<error>{type(exc).__name__}</error>"
    return started, int(status), body


def fetch_series_windows(requests: DataFrame, fetch: Callable, attempts: int = 3,
                         waits: tuple[float, ...] = (2.0, 4.0), max_parallel: int = 8,
                         clock: Callable[[], dt.datetime] = dt.datetime.now, context: tuple[str, ...] = ()) -> DataFrame:
    """Fetch every request window; one output row per attempt.

    ``requests`` needs ``series_id, economy_id, indicator, series_group,
    window_start, window_end``; the result has the layout of landed payloads.  An attempt succeeds with status
    200 and a JSON array body; otherwise the request is retried after the next
    wait of ``waits`` until ``attempts`` are used up.
    """
    columns = [c.split()[0] for c in SERIES_ATTEMPT_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for frame in batches for row in frame.itertuples(index=False)):
            args = (row.series_id, row.window_start.strftime("%d/%m/%Y"), row.window_end.strftime("%d/%m/%Y"))
            given = {name: getattr(row, name) for name in context}
            for attempt in range(1, attempts + 1):
                started, status, body = _call(fetch, args, given, clock)
                yield pd.DataFrame([(row.series_id, row.economy_id, row.indicator, row.series_group,
                                     row.window_start, row.window_end, started, attempt, status, body, clock())],
                                   columns=columns)
                if status == 200 and _is_json_array(body):
                    break
                if attempt < attempts and waits:
                    time.sleep(waits[min(attempt - 1, len(waits) - 1)])

    cols = ["series_id", "economy_id", "indicator", "series_group", "window_start", "window_end"]
    fetched = requests.select(*cols, *context).repartition(max_parallel, "series_id").mapInPandas(run, SERIES_ATTEMPT_SCHEMA)
    attempt = F.xxhash64("series_id", "window_start", "window_end", "requested_at", "attempt")
    return fetched.withColumn("batch_id", attempt).select(*schemas.SERIES_BATCHES.fieldNames())


def fetch_survey_chains(requests: DataFrame, fetch: Callable, page_top: int = 1000, attempts: int = 3,
                        waits: tuple[float, ...] = (2.0, 4.0), max_parallel: int = 8,
                        clock: Callable[[], dt.datetime] = dt.datetime.now, context: tuple[str, ...] = ()) -> DataFrame:
    """Page through every survey request; one output row per page attempt.

    ``requests`` needs ``economy_id, resource, filter``, and may give the
    ``page_skip`` at which to begin.  Pages of
    ``page_top`` items are requested at offsets 0, top, 2 x top, ... until the
    first page with fewer items, however many there are; each is passed on as it
    arrives.  A page without a ``value`` array is retried;
    a page that still fails ends its chain, which the chain check then reports
    as incomplete.
    """
    columns = [c.split()[0] for c in SURVEY_PAGE_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for frame in batches for row in frame.itertuples(index=False)):
            skip, items = int(row.page_skip), page_top
            given = {name: getattr(row, name) for name in context}
            while items is not None and items >= page_top:
                for attempt in range(1, attempts + 1):
                    started, status, body = _call(fetch, (row.resource, row.filter, skip, page_top), given, clock)
                    yield pd.DataFrame([(row.economy_id, row.resource, row.filter, skip, page_top,
                                         started, attempt, status, body)], columns=columns)
                    items = _page_items(body) if status == 200 else None
                    if items is not None:
                        break
                    if attempt < attempts and waits:
                        time.sleep(waits[min(attempt - 1, len(waits) - 1)])
                skip += page_top

    begin = requests if "page_skip" in requests.columns else requests.withColumn("page_skip", F.lit(0))
    others = [name for name in context if name not in ("economy_id", "page_skip")]
    fetched = (begin.select("economy_id", "resource", "filter", "page_skip", *others).repartition(max_parallel, "economy_id")
               .mapInPandas(run, SURVEY_PAGE_SCHEMA))
    attempt = F.xxhash64("economy_id", "filter", "page_skip", "requested_at", "attempt")
    return fetched.withColumn("request_id", attempt).select(*schemas.SURVEY_PAGES.fieldNames())
