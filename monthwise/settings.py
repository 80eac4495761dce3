"""Defaults shared by the jobs.

Dates that drive a computation are parameters of every operator.  The job-level
defaults below describe the bundled warehouse snapshot: its reporting date, the
moment freshness is graded, and the standard constants of the indicator maths.
Override them per call, or for a whole session through the Spark conf keys
``monthwise.as_of`` and ``monthwise.now``.
"""

from __future__ import annotations

# Reporting date of the warehouse snapshot (the day of its last landing run).
DEFAULT_AS_OF = "2026-12-15"
# Moment at which source freshness is graded (before the last landing runs).
DEFAULT_NOW = "2026-12-12 12:00:00"

# Business days per year used to annualise a daily rate.
BUSINESS_DAYS_PER_YEAR = 252
# Retention of the aligned monthly table, in months (ten years).
RETENTION_MONTHS = 120
# Years of history fetched when nothing is stored yet (from 1 January).
BACKFILL_YEARS = 10
# Days a single series request may span after its start date (inclusive window
# of at most this many plus one days).
MAX_WINDOW_DAYS = 3650
# Months recomputed and replaced by an incremental panel refresh.
PANEL_LOOKBACK_MONTHS = 13
# Freshness limits in hours: warn above the first, error above the second.
FRESHNESS_WARN_HOURS = 36
FRESHNESS_ERROR_HOURS = 72

# Series groups a load covers, in the warehouse's naming.
SERIES_GROUPS = ("inflacao", "juros", "cambio", "credito")
# Source name of the forecast survey, next to the series groups.
SURVEY_SOURCE = "survey"
# Resource of the survey service that holds 12-month inflation forecasts.
SURVEY_RESOURCE = "Inflation12M"

# Headline indicators of the aligned monthly table and how a month's value is
# formed from the month's points: the unweighted mean, or the value at the
# latest date.  Column order of the aligned table follows this order.
HEADLINE_RULES = {
    "ipca": "mean",
    "ipca15": "mean",
    "igpm": "mean",
    "selic_diaria": "mean",
    "meta_selic": "last",
    "usd_brl": "mean",
    "eur_brl": "mean",
    "inadimplencia_pf": "last",
    "spread_medio": "last",
}

# Survey answers that are staged as the 12-month inflation forecast.
FORECAST_INDICATOR = "ipca"
FORECAST_HORIZON = "12m"
# Label of the forecast-versus-actual comparison and its accepted values.
FORECAST_LABEL = "ipca_12m"
ACCEPTED_FORECAST_LABELS = ("ipca_12m",)

# Canonical survey answer: headline index, unsmoothed, calculation base 0.
CANONICAL_SURVEY_INDICATOR = "IPCA"
CANONICAL_SURVEY_SMOOTHED = "N"
CANONICAL_SURVEY_BASE = 0

# Unit of the monthly percent-change series that compound.
MONTHLY_PERCENT_UNIT = "% per month"

# Allowed mart ranges (inclusive).
POLICY_RATE_RANGE = (0, 100)
MONTHS_SCORED_RANGE = (1, 12)


def as_of_of(spark, as_of: str | None = None) -> str:
    """The reporting date: the argument, else ``monthwise.as_of``, else the default."""
    if as_of is not None:
        return as_of
    return spark.conf.get("monthwise.as_of", DEFAULT_AS_OF)


def now_of(spark, now: str | None = None) -> str:
    """The freshness instant: the argument, else ``monthwise.now``, else the default."""
    if now is not None:
        return now
    return spark.conf.get("monthwise.now", DEFAULT_NOW)
