"""How far each source has come, from summaries that loads keep.

The newest date and load of every economy's sources are taken from the stored
tables once.  After that each load writes those of its own new rows, so that
planning a fetch or judging freshness reads a few rows per load and no history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise import settings
from monthwise.operators.staging import union_all
from monthwise.plans import ingestion, quality
from monthwise.session import new_work_dir
from monthwise.sources import planning
from monthwise.sources.commits import CommittedTables
from monthwise.sources.tables import Warehouse


def newest_of_sources(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """``last_date`` and ``newest_load`` per economy and source, over the stored tables and all loads below ``work_dir``."""
    kept, loads, wh = CommittedTables(spark, f"{work_dir}/positions"), CommittedTables(spark, work_dir), Warehouse(spark, base_dir)
    kept.commit("stored", newest=planning.newest_stored(wh.observations).unionByName(planning.newest_stored(wh.surveys)))
    parts = [kept.read("newest"), loads.read("observations_newest"), loads.read("forecast_surveys_newest")]
    return union_all([part for part in parts if part is not None]).groupBy("economy_id", "source").agg(
        F.max("last_date").alias("last_date"), F.max("newest_load").alias("newest_load"))


def source_positions(spark: SparkSession, base_dir: str, as_of: str | None = None, now: str | None = None,
                     work_dir: str | None = None) -> DataFrame:
    """Load what has landed, then report where every economy's sources stand.

    One row per economy and source: the newest stored date, the date from which
    the next fetch resumes, and the age and grade of the newest load.
    """
    work = work_dir or new_work_dir(spark, "positions")
    wh = Warehouse(spark, base_dir)
    ingestion.load_landing(spark, base_dir, "observations", wh.batches, work)
    ingestion.load_landing(spark, base_dir, "forecast_surveys", wh.pages, work)
    newest = newest_of_sources(spark, base_dir, work)
    resume = planning.resume_after(wh.economies, newest, settings.as_of_of(spark, as_of))
    return resume.join(quality.freshness_of(wh.economies, newest, settings.now_of(spark, now)), ["economy_id", "source"])
