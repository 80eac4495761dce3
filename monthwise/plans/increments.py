"""The macro panel kept up to date from new points alone.

Monthly partial results of the stored table are made once, and those of each
load are added.  A refresh rebuilds the panel of the economies that a load
touched and keeps the rows of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise import settings
from monthwise.operators import monthly, staging
from monthwise.operators.partials import monthly_partials, wide_from_partials
from monthwise.plans import ingestion, marts
from monthwise.session import new_work_dir
from monthwise.sources.commits import CommittedTables
from monthwise.sources.tables import Warehouse


def add_partials(kept: CommittedTables, loads: CommittedTables, stored: DataFrame) -> int:
    """Make the partial results of ``stored`` or, after that, of the loads that came later; returns how many loads they cover."""
    steps = [step for step in loads.steps() if step.startswith("observations-")]
    made = [int(step.split("-")[1]) for step in kept.steps() if step.startswith("points-")]
    if not made:
        kept.commit(f"points-{len(steps)}", partials=monthly_partials(staging.stage_series(stored), marts.ECONOMY))
        return len(steps)
    for number in range(max(made), len(steps)):
        new = staging.stage_series(loads.written_by(steps[number], "observations"))
        kept.commit(f"points-{number + 1}", partials=monthly_partials(new, marts.ECONOMY), touched=new.select("economy_id").distinct())
    return len(steps)


def refresh_panel(kept: CommittedTables, covered: int, as_of: str) -> None:
    """Write the panel as of a date after ``covered`` loads, unless that version exists.

    An earlier panel of the same date lends the rows of economies without new
    points; another date moves the retention cut, so all economies are rebuilt.
    """
    version, steps = f"panel-{as_of}-{covered}", kept.steps()
    if version in steps:
        return
    partials, older = kept.read("partials"), None
    earlier = [step for step in steps if step.startswith(f"panel-{as_of}-")]
    if earlier:
        touched = None
        for number in range(int(earlier[-1].split("-")[-1]), covered):
            new = kept.written_by(f"points-{number + 1}", "touched")
            touched = new if touched is None else touched.union(new)
        partials = partials.join(touched.distinct(), "economy_id", "left_semi")
        older = kept.written_by(earlier[-1], "macro_panel").join(touched, "economy_id", "left_anti")
    aligned = monthly.align(wide_from_partials(partials, marts.ECONOMY), marts.ECONOMY, as_of)
    panel = marts.present(marts.build_panel(aligned, marts.ECONOMY), marts.ECONOMY + ["month"], marts.PANEL_COLUMNS)
    kept.commit(version, macro_panel=panel.unionByName(older) if older else panel)


def panel_from_new_points(spark: SparkSession, base_dir: str, as_of: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Load the landed series payloads and bring the macro panel up to date without reading the history again.

    Loads and partial results stay below ``work_dir``.  The first call there
    reads the stored table once.  The panel equals one built from the whole loaded table.
    """
    as_of = settings.as_of_of(spark, as_of)
    work = work_dir or new_work_dir(spark, "panel-increments")
    loads, kept, wh = CommittedTables(spark, work), CommittedTables(spark, f"{work}/panel"), Warehouse(spark, base_dir, work)
    refresh_panel(kept, add_partials(kept, loads, wh.observations), as_of)
    ingestion.load_landing(spark, base_dir, "observations", wh.batches, work)
    refresh_panel(kept, add_partials(kept, loads, wh.observations), as_of)
    return kept.newest("macro_panel")
