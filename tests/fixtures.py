"""Small warehouse tables built inside the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from monthwise import schemas

HEADLINE_GROUPS = {
    "ipca": "inflacao", "ipca15": "inflacao", "igpm": "inflacao", "selic_diaria": "juros",
    "meta_selic": "juros", "usd_brl": "cambio", "eur_brl": "cambio", "inadimplencia_pf": "credito",
    "spread_medio": "credito",
}
STAMP = dt.datetime(2024, 6, 30, 10, 0, 0)


def observations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (series_id, economy_id, indicator, obs_date, value)."""
    full = [(sid, eid, ind, HEADLINE_GROUPS.get(ind, "inflacao"), d,
             None if v is None else Decimal(str(v)), STAMP) for sid, eid, ind, d, v in rows]
    return spark.createDataFrame(full, schemas.OBSERVATIONS)


def months(start: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def constant_fixture(spark: SparkSession, economy_id: int = 1):
    """Eighteen months of constant series from January 2023 and one survey per month."""
    first = dt.date(2023, 1, 1)
    rows = []
    monthly = {"ipca": 0.50, "ipca15": 0.45, "igpm": 0.30, "meta_selic": 10.75, "inadimplencia_pf": 3.20,
               "spread_medio": 20.00}
    for i, (ind, v) in enumerate(monthly.items()):
        rows += [(100 + i, economy_id, ind, d, v) for d in months(first, 18)]
    every_five = [first + dt.timedelta(days=5 * k) for k in range(104)]
    for i, (ind, v) in enumerate({"selic_diaria": 0.04, "usd_brl": 5.00, "eur_brl": 5.50}.items()):
        rows += [(200 + i, economy_id, ind, d, v) for d in every_five]
    obs = observations(spark, rows)
    survey_rows = [(economy_id, "ipca", "12m", d.replace(day=5), Decimal("4.50"), Decimal("4.52"), 50, STAMP)
                   for d in months(first, 18)]
    surveys = spark.createDataFrame(survey_rows, schemas.FORECAST_SURVEYS)
    return obs, surveys


def catalog(spark: SparkSession) -> DataFrame:
    rules = {"ipca": "mean", "ipca15": "mean", "igpm": "mean", "selic_diaria": "mean", "meta_selic": "last",
             "usd_brl": "mean", "eur_brl": "mean", "inadimplencia_pf": "last", "spread_medio": "last"}
    units = {"ipca": "% per month", "ipca15": "% per month", "igpm": "% per month"}
    rows = [(ind, 1000 + i, ind, units.get(ind, "level"), "monthly", HEADLINE_GROUPS[ind], rule, "test")
            for i, (ind, rule) in enumerate(rules.items())]
    return spark.createDataFrame(rows, schemas.INDICATOR_CATALOG)
