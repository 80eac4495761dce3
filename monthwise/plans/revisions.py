"""Every value that a source ever published for a point, as numbered versions.

The incremental load keeps the first value of a point for good.  Here a changed
value becomes the next version, so first-published and current figures can both
be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from monthwise import schemas
from monthwise.operators import loading
from monthwise.plans import ingestion
from monthwise.session import ensure_checkpoint_dir, new_work_dir
from monthwise.sources.commits import CommittedTables
from monthwise.sources.tables import Warehouse

POINT = loading.SERIES_KEY
ABOUT = ["economy_id", "indicator", "series_group"]
VERSION = f"series_id long, obs_date date, version int, economy_id long, indicator string, series_group string, value {schemas.VALUE_TYPE.simpleString()}, run_date date"


def new_versions(known: DataFrame, delivered: DataFrame) -> DataFrame:
    """The versions that deliveries add to the ``known`` ones, in the same columns.

    ``delivered`` has at most one row per point and ``run_date``.  Runs are
    applied in order; a value equal to the one before it adds nothing, and NULL
    is a value like any other.
    """
    newest = known.join(delivered.select(*POINT).distinct(), POINT, "left_semi").groupBy(*POINT).agg(F.max(F.struct("version", "value")).alias("last"))
    values = (newest.select(*POINT, "last.version", "last.value", F.lit(True).alias("old"))
              .unionByName(delivered.withColumn("old", F.lit(False)), allowMissingColumns=True))
    runs = Window.partitionBy(*POINT).orderBy(F.desc("old"), "run_date")
    changed = ~F.col("old") & (F.lag("old").over(runs).isNull() | ~F.col("value").eqNullSafe(F.lag("value").over(runs)))
    marked = values.withColumn("changed", changed)
    number = F.coalesce(F.first("version").over(runs), F.lit(0)) + F.count_if("changed").over(runs)
    return marked.withColumn("version", number.cast("int")).where("changed").select(*known.columns)


def series_revision_load(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the landed series payloads as versions; returns all versions of all points, the newest marked ``is_current``.

    Stored points are version 1.  Units are accepted or rejected as in the
    incremental load, and a unit that was applied is not applied again.  New
    versions are written below ``work_dir``.
    """
    ensure_checkpoint_dir(spark)
    wh, tables = Warehouse(spark, base_dir), CommittedTables(spark, work_dir or new_work_dir(spark, "revisions"))
    stored = wh.observations.select(*POINT, F.lit(1).alias("version"), *ABOUT, "value", F.lit(None).cast("date").alias("run_date"))
    step = f"revisions-{ingestion.landing_name(wh.batches, 'batch_id')}"
    if step not in tables.steps():
        result = loading.load_series(wh.observations, wh.batches, cache=True)
        applied = tables.read("applied")
        sent = result.sent.join(applied, loading.SERIES_UNIT, "left_anti") if applied else result.sent
        delivered = loading.pick_one(sent.select(*POINT, *ABOUT, "value", "run_date", "landed_at", "batch_id", "position"),
                                     [*POINT, "run_date"], ["landed_at", "batch_id", "position"])
        known = stored.unionByName(tables.read("revisions", VERSION))
        new = new_versions(known, delivered.select(*POINT, *ABOUT, "value", "run_date"))
        tables.commit(step, revisions=new, applied=sent.select(*loading.SERIES_UNIT).distinct())
        result.release()
    revisions = tables.read("revisions", VERSION)
    last = revisions.groupBy(*POINT).agg(F.max("version").alias("last"))
    current = F.col("version") == F.coalesce("last", F.lit(1))
    return stored.unionByName(revisions).join(last, POINT, "left").withColumn("is_current", current).drop("last")
