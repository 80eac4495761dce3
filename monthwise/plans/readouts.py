"""Readouts for analysts: rate cycles, yearly returns, weekly surveys, regional standing, and what moves first."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from monthwise import settings
from monthwise.functions import exact_mean, month_start, round_double
from monthwise.operators import staging
from monthwise.plans import marts
from monthwise.sources.tables import Warehouse

COMPARED_INDICATORS = ("ipca_12m", "meta_selic", "inadimplencia_pf", "spread_medio")
LEADING_INDICATORS = ("meta_selic", "ipca", "usd_brl_mom")
LONGEST_LAG = 12


def month_number(month: str) -> Column:
    """Months since year 0, so that window frames can count calendar months."""
    return F.year(month) * 12 + F.month(month)


# --- policy rate cycles ---------------------------------------------------------------------------------------------

def rate_cycles(points: DataFrame) -> DataFrame:
    """Runs of successive moves in one direction per series, numbered by date.

    A move is a point whose value differs from the one before; points without a
    change neither count nor end a cycle.
    """
    by_date = Window.partitionBy("series_id").orderBy("obs_date", "value")
    moves = points.withColumn("before", F.lag("value").over(by_date)).where("value != before").withColumn("up", F.expr("value > before"))
    turns = moves.withColumn("turn", (~F.col("up").eqNullSafe(F.lag("up").over(by_date))).cast("int"))
    numbered = turns.withColumn("cycle_no", F.sum("turn").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    place = F.struct("obs_date", "value")
    return numbered.groupBy("series_id", "cycle_no").agg(
        F.min_by("economy_id", place).alias("economy_id"), F.when(F.every("up"), "up").otherwise("down").alias("direction"),
        F.min("obs_date").alias("first_move"), F.max("obs_date").alias("last_move"), F.count("*").alias("moves"),
        F.min_by("before", place).alias("rate_before"), F.max_by("value", place).alias("rate_after"))


def policy_rate_cycles(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Tightening and easing cycles of every policy rate, with yearly inflation when each began and a year after it ended."""
    observations = Warehouse(spark, base_dir).observations
    cycles = rate_cycles(observations.where("indicator = 'meta_selic' and value is not null"))
    inflation = marts.build_aligned(observations, marts.ECONOMY, settings.as_of_of(spark, as_of)).select("economy_id", "month", "ipca_12m")
    for name, month in (("inflation_before", month_start("first_move")), ("inflation_after", F.add_months(month_start("last_move"), 12))):
        beside = inflation.withColumnRenamed("ipca_12m", name)
        cycles = cycles.withColumn("month", month).join(beside, ["economy_id", "month"], "left").drop("month")
    return cycles.select("series_id", "cycle_no", "economy_id", "direction", "first_move", "last_move", "moves", "rate_before", "rate_after",
                         "inflation_before", "inflation_after")


# --- returns --------------------------------------------------------------------------------------------------------

def yearly_returns(staged: DataFrame) -> DataFrame:
    """What 12 calendar months in cash and in dollars earned per economy and month, in percent and unrounded.

    Cash compounds every daily rate and needs points in each of the 12 months;
    dollars compare the month's mean rate with that of a year before.
    """
    daily, dollar = F.col("indicator") == "selic_diaria", F.col("indicator") == "usd_brl"
    monthly = staged.where(daily | dollar).groupBy("economy_id", month_start("obs_date").alias("month")).agg(
        F.count_if(daily).alias("days"), F.product(F.when(daily, 1 + F.col("value").cast("double") / 100)).alias("growth"),
        exact_mean(F.when(dollar, F.col("value"))).cast("double").alias("rate"))
    by_month = Window.partitionBy("economy_id").orderBy(month_number("month"))
    year, before = by_month.rangeBetween(-11, 0), by_month.rangeBetween(-12, -12)
    cash = F.when(F.count(F.when(F.col("days") > 0, 1)).over(year) == 12, (F.product(F.when(F.col("days") > 0, F.col("growth"))).over(year) - 1) * 100)
    earlier = monthly.select("*", cash.alias("cash_12m"), F.max("rate").over(before).alias("earlier"))
    return earlier.select("economy_id", "month", "cash_12m", F.try_divide(F.col("rate") - F.col("earlier"), "earlier").alias("dollar")).select(
        "economy_id", "month", "cash_12m", (F.col("dollar") * 100).alias("dollar_12m"))


def cash_and_dollar_returns(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """What a year in cash or in dollars earned per economy and month, before and after inflation."""
    observations = Warehouse(spark, base_dir).observations
    months = marts.build_aligned(observations, marts.ECONOMY, settings.as_of_of(spark, as_of)).select(
        "economy_id", "month", F.col("ipca_12m").alias("inflation_12m"))
    returns = months.join(yearly_returns(staging.stage_series(observations)), ["economy_id", "month"], "left")

    def real(name: str) -> Column:
        prices = F.when(F.col("inflation_12m") > -100, 1 + F.col("inflation_12m") / 100)
        return round_double(((1 + F.col(name) / 100) / prices - 1) * 100, 4).alias(f"real_{name}")

    return returns.select("economy_id", "month", round_double("cash_12m", 4).alias("cash_12m"), round_double("dollar_12m", 4).alias("dollar_12m"),
                          "inflation_12m", real("cash_12m"), real("dollar_12m"))


# --- surveys --------------------------------------------------------------------------------------------------------

def weekly_survey_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's survey median beside those of one and four weeks before, and for how many weeks its direction has held."""
    question = ["economy_id", "indicator", "horizon"]
    answers = Warehouse(spark, base_dir).surveys.where("median is not null")
    weekly = answers.groupBy(*question, F.date_trunc("week", "survey_date").cast("date").alias("week")).agg(
        F.max(F.struct("survey_date", "median"))["median"].alias("median"))
    by_week = Window.partitionBy(*question).orderBy(F.unix_date("week"))
    weekly = weekly.select("*", *[F.max("median").over(by_week.rangeBetween(-days, -days)).alias(name)
                                  for name, days in (("week_ago", 7), ("four_weeks_ago", 28))])
    weekly = weekly.withColumn("direction", F.expr(
        "case when median > week_ago then 'up' when median < week_ago then 'down' when median = week_ago then 'stable' end"))
    # Rows of one known direction in a row are weeks in a row, because each has a week before it.
    turn = (~F.col("direction").eqNullSafe(F.lag("direction").over(by_week))).cast("int")
    streaks = weekly.withColumn("turn", turn).withColumn("streak", F.sum("turn").over(by_week))
    held = F.row_number().over(Window.partitionBy(*question, "streak").orderBy("week"))
    return streaks.select(*question, "week", "median", "week_ago", "four_weeks_ago", "direction",
                          F.when(F.col("direction").isNotNull(), held).otherwise(0).alias("weeks_held"))


# --- comparisons over the macro panel -------------------------------------------------------------------------------

def _panel(spark: SparkSession, base_dir: str, as_of: str | None) -> DataFrame:
    aligned = marts.build_aligned(Warehouse(spark, base_dir).observations, marts.ECONOMY, settings.as_of_of(spark, as_of))
    return marts.present(marts.build_panel(aligned, marts.ECONOMY), marts.ECONOMY + ["month"], marts.PANEL_COLUMNS)


def standing_among_peers(panel: DataFrame, economies: DataFrame, indicators: tuple[str, ...] = COMPARED_INDICATORS) -> DataFrame:
    """Each economy's value against the median of its region's economies in the same month; equal values share a position."""
    values = panel.unpivot(["economy_id", "month"], list(indicators), "indicator", "value").where("value is not null")
    placed = values.join(economies.where("region is not null").select("economy_id", "region"), "economy_id")
    peers = Window.partitionBy("region", "month", "indicator")
    compared = placed.select("*", F.count("*").over(peers).alias("n_economies"), F.median("value").over(peers).alias("region_median"),
                             F.rank().over(peers.orderBy(F.desc("value"))).cast("long").alias("position"))
    return compared.select("economy_id", "month", "indicator", "region", "value", "n_economies", "region_median",
                           F.round(F.col("value") - F.col("region_median"), 6).alias("gap"), "position")


def regional_comparison(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Where each economy stands among its region's in inflation, policy rate, delinquency and bank spread, month by month."""
    return standing_among_peers(_panel(spark, base_dir, as_of), Warehouse(spark, base_dir).economies)


def lead_lag(panel: DataFrame, names: tuple[str, ...] = LEADING_INDICATORS, longest: int = LONGEST_LAG) -> DataFrame:
    """Correlation per economy between each indicator and every other one, 0 to ``longest`` calendar months later.

    NULL with fewer than two pairs of values or when either side is constant.
    All later values come from one window, so the panel is shuffled once, by economy.
    """
    by_month = Window.partitionBy("economy_id").orderBy(month_number("month"))
    later = [F.max(F.struct(*names)).over(by_month.rangeBetween(lag, lag)).alias(f"after_{lag}") for lag in range(longest + 1)]
    pairs = F.array(*[F.struct(F.lit(leader).alias("leader"), F.lit(follower).alias("follower"), F.lit(lag).alias("lag"),
                               F.col(leader).alias("x"), F.col(f"after_{lag}.{follower}").alias("y"))
                      for leader, follower in permutations(names, 2) for lag in range(longest + 1)])
    both = panel.select("economy_id", "month", *names).select("*", *later).select("economy_id", F.inline(pairs)).where("x is not null and y is not null")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return both.groupBy("economy_id", "leader", "follower", "lag").agg(
        F.count("*").alias("n_pairs"), F.when(varies, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)), 6)).alias("correlation"))


def indicator_lead_lag(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Which moves first: policy rate, inflation and dollar rate per economy, each leading the others by up to a year."""
    return lead_lag(_panel(spark, base_dir, as_of))
