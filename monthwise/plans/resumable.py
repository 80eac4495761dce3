"""Fetches that go on over several sittings, for sources that fail now and then.

A fetch keeps its requests, every attempt at them and what was loaded in one
folder.  A sitting asks for what is still open and loads each unit (an economy's
series group, or an economy's survey) once all of it was delivered.  A step that
is complete is never repeated, so a fetch can be stopped anywhere and called
again: nothing is lost, asked twice or inserted twice.

All rows of a fetch belong to the run that planned it, however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from monthwise import schemas
from monthwise.operators import loading
from monthwise.sources.commits import CommittedTables
from monthwise.plans.fetching import Source
from monthwise.session import ensure_checkpoint_dir
from monthwise.sources import payloads, planning

WINDOW = ["series_id", "window_start"]
GROUP = ["economy_id", "series_group"]
PAGE = ["economy_id", "page_skip"]
ECONOMY = ["economy_id"]


def _attempts(run: CommittedTables, layout: StructType) -> DataFrame:
    """Every attempt so far, with the sitting that made it and the ``size`` of what it delivered, NULL if it failed."""
    return run.read("attempts", StructType([*layout.fields, StructField("sitting", IntegerType()), StructField("size", IntegerType())]))


def _size(attempts: DataFrame) -> Column:
    """Points or answers that an attempt delivered; NULL if it failed."""
    body = F.col("body")
    held = payloads.page_items(body) if "page_skip" in attempts.columns else F.when(payloads.is_json_array(body), F.json_array_length(body))
    return F.when(F.col("http_status") == 200, held)


def _ask(run: CommittedTables, open_requests, source: Source, sitting: int, portions: int, key: list[str]) -> None:
    """Ask for the open requests, a portion at a time, so that a stop loses the answers to one portion at most."""
    for portion in range(portions):
        step = f"asked-{sitting}-{portion}"
        if step not in run.steps():
            share = F.pmod(F.xxhash64(*key), F.lit(portions)) == portion
            attempts = source(open_requests().where(share))
            run.commit(step, attempts=attempts.withColumn("sitting", F.lit(sitting)).withColumn("size", _size(attempts)))


def _load(run: CommittedTables, table: str, stored: DataFrame, complete: DataFrame, unit: list[str], layout: StructType,
          load, as_of: str, sitting: int) -> None:
    """Validate and insert the units that are complete and not loaded or rejected yet."""
    step = f"loaded-{sitting}"
    if step in run.steps():
        return
    loads = run.read("loads")
    due = complete.join(loads, unit, "left_anti") if loads else complete
    delivered = _attempts(run, layout).where("size is not null").join(due, unit, "left_semi").select(*layout.fieldNames())
    stored = stored.unionByName(run.read(table, stored.schema))
    result = load(stored, delivered.withColumn("run_date", F.lit(as_of).cast("date")), cache=True).materialised()
    run.commit(step, **{table: result.inserted.drop("run_date"), "loads": result.report.withColumn("sitting", F.lit(sitting)),
                        "violations": result.violations})
    result.release()


def _outcome(run: CommittedTables, layout: StructType, key: list[str]) -> DataFrame:
    """Per request: ``attempts``, the sitting that delivered it, and how much it held."""
    return _attempts(run, layout).groupBy(*key).agg(
        F.count("*").cast("int").alias("attempts"), F.min(F.when(F.col("size").isNotNull(), F.col("sitting"))).alias("delivered_in"),
        F.max("size").cast("long").alias("size"))


def _accepted(run: CommittedTables, unit: list[str]) -> DataFrame:
    return run.read("loads").where("accepted").select(*unit, F.col("sitting").alias("loaded_in"))


# --- series ---------------------------------------------------------------------------------------------------------

def series_sitting(stored: DataFrame, registry: DataFrame, source: Source, work_dir: str, as_of: str, sitting: int,
                   portions: int = 1) -> int:
    """Plan a fetch of every active series up to ``as_of``, or go on with the one in ``work_dir``; returns how many requests are open.

    The source gets each open request with ``asked``, the number of attempts
    made before, and returns every attempt in the layout of landed payloads.
    ``sitting`` counts from 1; a sitting that was stopped is called again with
    its number.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    run = CommittedTables(stored.sparkSession, work_dir)
    if not run.steps():
        run.commit("planned", requests=planning.series_requests(registry, planning.group_resume_dates(registry, stored, as_of), as_of))
    layout = schemas.SERIES_BATCHES

    def requests_so_far() -> DataFrame:
        outcome = _outcome(run, layout, WINDOW)
        return run.read("requests").join(outcome, WINDOW, "left").withColumn("asked", F.coalesce("attempts", F.lit(0)))

    _ask(run, lambda: requests_so_far().where("delivered_in is null").drop("attempts", "delivered_in", "size"), source, sitting, portions, WINDOW)
    complete = requests_so_far().groupBy(*GROUP).agg(F.every(F.col("delivered_in").isNotNull()).alias("whole")).where("whole")
    _load(run, "observations", stored, complete, GROUP, layout, loading.load_series, as_of, sitting)
    return requests_so_far().where("delivered_in is null").count()


def series_outcome(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per request of a series fetch: its attempts, when it was delivered and loaded, and its points."""
    run = CommittedTables(spark, work_dir)
    requests = run.read("requests").select("series_id", "window_start", "window_end", *GROUP)
    within = F.col("obs_date").between(F.col("window_start"), F.col("window_end"))
    new = run.read("observations").select("series_id", "obs_date").join(requests, "series_id").where(within)
    inserted = new.groupBy(*WINDOW).agg(F.count("*").alias("inserted"))
    return (requests.join(_outcome(run, schemas.SERIES_BATCHES, WINDOW), WINDOW, "left").join(_accepted(run, GROUP), GROUP, "left")
            .join(inserted, WINDOW, "left")
            .select(*WINDOW, "window_end", *GROUP, "attempts", "delivered_in", "loaded_in", F.col("size").alias("points"),
                    F.coalesce("inserted", F.lit(0)).alias("inserted")))


# --- surveys --------------------------------------------------------------------------------------------------------

def survey_sitting(stored: DataFrame, economies: DataFrame, source: Source, work_dir: str, as_of: str, sitting: int,
                   page_top: int = 1000, portions: int = 1) -> int:
    """Like ``series_sitting``, for survey answers; returns how many economies' page chains are open.

    A chain goes on at its first page that was not delivered, ``page_skip``.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    run = CommittedTables(stored.sparkSession, work_dir)
    if not run.steps():
        run.commit("planned", requests=planning.survey_requests(economies, stored, as_of))
    layout = schemas.SURVEY_PAGES

    def chains() -> DataFrame:
        pages = _outcome(run, layout, PAGE)
        delivered = F.col("delivered_in").isNotNull()
        chain = pages.groupBy("economy_id").agg(
            F.coalesce(F.max(F.when(delivered, F.col("page_skip"))) + page_top, F.lit(0)).alias("page_skip"),
            F.coalesce(F.min(F.when(delivered, F.col("size"))) < page_top, F.lit(False)).alias("whole"),
            F.max(F.when(~delivered, F.col("attempts"))).alias("asked"))
        return run.read("requests").join(chain, "economy_id", "left").na.fill({"page_skip": 0, "whole": False, "asked": 0})

    _ask(run, lambda: chains().where("not whole").drop("whole"), source, sitting, portions, ECONOMY)
    _load(run, "forecast_surveys", stored, chains().where("whole"), ECONOMY, layout, loading.load_surveys, as_of, sitting)
    return chains().where("not whole").count()


def survey_outcome(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per page of a survey fetch: its attempts, when it was delivered and loaded, and its answers."""
    run = CommittedTables(spark, work_dir)
    pages = _attempts(run, schemas.SURVEY_PAGES).where("size is not null")
    answers = payloads.decode_survey(pages, PAGE).groupBy("economy_id", "survey_date").agg(F.min("page_skip").alias("page_skip"))
    inserted = run.read("forecast_surveys").join(answers, ["economy_id", "survey_date"]).groupBy(*PAGE).agg(F.count("*").alias("inserted"))
    return (_outcome(run, schemas.SURVEY_PAGES, PAGE).join(_accepted(run, ECONOMY), ECONOMY, "left").join(inserted, PAGE, "left")
            .select(*PAGE, "attempts", "delivered_in", "loaded_in", F.col("size").alias("answers"), F.coalesce("inserted", F.lit(0)).alias("inserted")))
