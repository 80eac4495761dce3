"""Monthly alignment: long monthly summaries and the wide aligned table.

Both aggregate raw points to one row per entity and month *before* any window
or pivot runs, so the windows work on at most one row per month and entity.
The aggregates (count, avg, max, max_by) all have partial forms, so a hot
entity is pre-aggregated on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from monthwise import settings
from monthwise.functions import annualize_daily_rate, exact_mean, month_start, small_dimension
from monthwise.operators.windows import forward_compounded, trailing_compounded


def monthly_summary(staged: DataFrame, catalog: DataFrame, key: str = "series_id") -> DataFrame:
    """One row per series and month with at least one staged point.

    ``n_points`` counts the month's points, ``mean_value`` is their unweighted
    mean (DECIMAL with 12 places), ``last_date`` / ``last_value`` the latest
    point, and ``monthly_value`` is the mean or the last value according to the
    indicator's ``monthly_rule`` in the catalog (NULL for an unknown indicator).
    Results stay DECIMAL; callers cast for presentation.
    """
    monthly = (
        staged.groupBy(key, month_start("obs_date").alias("month"))
        .agg(
            F.max("economy_id").alias("economy_id"),
            F.max("indicator").alias("indicator"),
            F.count(F.lit(1)).alias("n_points"),
            exact_mean(F.col("value")).alias("mean_value"),
            F.max("obs_date").alias("last_date"),
            F.max_by("value", "obs_date").alias("last_value"),
        )
    )
    rules = small_dimension(catalog.select("indicator", "monthly_rule", "unit", "frequency"))
    return (
        monthly.join(rules, "indicator", "left")
        .withColumn(
            "monthly_value",
            F.when(F.col("monthly_rule") == "mean", F.col("mean_value"))
            .when(F.col("monthly_rule") == "last", F.col("last_value").cast("decimal(20,12)")),
        )
    )


def pivot_monthly(staged: DataFrame, keys: list[str], rules: dict[str, str] | None = None) -> DataFrame:
    """Long points to one wide row per entity and month.

    Each indicator of ``rules`` becomes a column: the unweighted mean of the
    month's points (``mean``) or the value at the month's latest date
    (``last``); NULL when the month has none.  A month with points only of other
    indicators still gets a row.  Conditional aggregates keep this a single
    hash aggregate with map-side partial aggregation.
    """
    rules = rules or settings.HEADLINE_RULES
    aggregates = []
    for indicator, rule in rules.items():
        hit = F.col("indicator") == indicator
        if rule == "mean":
            aggregates.append(exact_mean(F.when(hit, F.col("value"))).alias(indicator))
        elif rule == "last":
            aggregates.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("obs_date"))).alias(indicator))
        else:
            raise ValueError(f"unknown monthly rule {rule!r} for {indicator}")
    return staged.groupBy(*keys, month_start("obs_date").alias("month")).agg(*aggregates)


def aligned_monthly(staged: DataFrame, keys: list[str], as_of: str,
                    business_days: int = settings.BUSINESS_DAYS_PER_YEAR,
                    retention_months: int = settings.RETENTION_MONTHS) -> DataFrame:
    """Align daily, per-meeting and monthly headline series to one monthly row.

    Per entity (``keys``; empty for a single economy) and month: the nine
    headline indicators, trailing and forward 12-month compounded inflation and
    the annualised overnight rate.  Retention (months on or after ``as_of``
    minus ten years) is applied last, so the windows still see older months.
    Indicator columns stay DECIMAL; the compounded and annualised columns are
    DOUBLE rounded to 2 places.
    """
    return align(pivot_monthly(staged, keys), keys, as_of, business_days, retention_months)


def align(wide: DataFrame, keys: list[str], as_of: str, business_days: int = settings.BUSINESS_DAYS_PER_YEAR,
          retention_months: int = settings.RETENTION_MONTHS) -> DataFrame:
    """Derive the columns of ``aligned_monthly`` from a wide monthly table and cut it to the retained months."""
    wide = trailing_compounded(wide, keys, "ipca", "ipca_12m")
    wide = forward_compounded(wide, keys, "ipca", "ipca_12m_fwd")
    wide = wide.withColumn("selic_annualized", annualize_daily_rate(F.col("selic_diaria"), business_days))
    cutoff = F.add_months(F.lit(as_of).cast("date"), -retention_months)
    return wide.where(F.col("month") >= cutoff).select(
        *keys, "month", "ipca", "ipca15", "igpm", "ipca_12m", "ipca_12m_fwd", "meta_selic", "selic_diaria",
        "selic_annualized", "usd_brl", "eur_brl", "inadimplencia_pf", "spread_medio",
    )
