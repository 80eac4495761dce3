"""Series profiles: coverage, staleness and gaps of every registered series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise import settings
from monthwise.functions import month_start, small_dimension
from monthwise.operators.staging import stage_series
from monthwise.sources.tables import Warehouse


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, row and NULL counts and months covered of every registered series.

    One scan: points are first reduced to one row per series and month (with
    map-side partial aggregation), then rolled up per series, so the distinct
    month count needs no second pass over the points.
    """
    wh = Warehouse(spark, base_dir)
    per_month = wh.observations.groupBy("series_id", month_start("obs_date").alias("month")).agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count(F.col("value")).alias("n_values"))
    totals = per_month.groupBy("series_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"),
        F.count_if(F.col("n_values") > 0).alias("n_months"))
    out = wh.registry.select("series_id", "economy_id", "indicator", "active").join(totals, "series_id", "left")
    return out.select("series_id", "economy_id", "indicator", "active", "first_date", "last_date",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_null", "n_months")])


def series_staleness(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Newest stored point and load of every active series against the reporting date."""
    wh = Warehouse(spark, base_dir)
    as_of_date = F.lit(settings.as_of_of(spark, as_of)).cast("date")
    latest = wh.observations.groupBy("series_id").agg(
        F.max("obs_date").alias("last_obs_date"), F.max("ingested_at").alias("last_ingested_at"))
    active = wh.registry.where(F.col("active")).select("series_id", "economy_id", "indicator", "frequency")
    out = active.join(latest, "series_id", "left")
    return out.select("series_id", "economy_id", "indicator", "frequency", "last_obs_date",
                      F.datediff(as_of_date, F.col("last_obs_date")).cast("int").alias("days_behind"),
                      "last_ingested_at")


def series_monthly_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months without a staged point inside each daily or monthly series' span.

    A 12-row window over such a series silently covers 13 calendar months.
    Each series' span is expanded to its months (bounded by its own length) and
    anti-joined with the months that hold points.
    """
    wh = Warehouse(spark, base_dir)
    kinds = small_dimension(wh.catalog.where(F.col("frequency").isin("daily", "monthly")).select("indicator"))
    staged = stage_series(wh.observations).join(kinds, "indicator", "left_semi")
    months = staged.groupBy("series_id", month_start("obs_date").alias("gap_month")).agg(
        F.max("economy_id").alias("economy_id"), F.max("indicator").alias("indicator"))
    spans = months.groupBy("series_id").agg(
        F.min("gap_month").alias("first"), F.max("gap_month").alias("last"),
        F.max("economy_id").alias("economy_id"), F.max("indicator").alias("indicator"))
    calendar = spans.select("series_id", "economy_id", "indicator",
                            F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("gap_month"))
    return calendar.join(months.select("series_id", "gap_month"), ["series_id", "gap_month"], "left_anti").select(
        "series_id", "gap_month", "economy_id", "indicator")
