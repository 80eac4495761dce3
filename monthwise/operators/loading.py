"""Incremental, idempotent, contract-checked loading.

The load of landed payloads is one declarative plan, not a loop over runs:

1. *Counted* payloads: exact copies of one landing (same id) count once, and
   for each request only its highest attempt counts.
2. The payloads are decoded and every contract violation is reported.
3. A *unit* (economy, series group and run date for series; economy and run
   date for surveys) with any violation is rejected whole.
4. Points of accepted units compete per key: the earliest run wins, then the
   earliest landing, id and position.  A key already stored never changes,
   even when it holds NULL or a different value.

Because acceptance does not depend on what is stored, applying the runs in
order equals this single ordering, and replaying the same payloads inserts
nothing.  Ties per key are broken by a total order, so the result does not
depend on partitioning or arrival order inside a task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from monthwise import schemas, settings
from monthwise.sources import payloads

SERIES_UNIT = ["economy_id", "series_group", "run_date"]
SURVEY_UNIT = ["economy_id", "run_date"]
SERIES_KEY = ["series_id", "obs_date"]
SURVEY_KEY = ["economy_id", "indicator", "horizon", "survey_date"]


def pick_one(df: DataFrame, partition: list[str], order: list[str], largest: bool = False) -> DataFrame:
    """One row per ``partition`` value: the row with the smallest (or largest) ``order``.

    ``order`` is a total order within a partition, so the pick does not depend on
    arrival order or partitioning.  Written as ``min``/``max`` over a struct that
    leads with the order columns, the pick is an aggregate with a partial phase:
    a key holding a large share of the rows is reduced on the map side before
    the shuffle, instead of being sorted whole in one task.
    """
    rest = [c for c in df.columns if c not in partition and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*partition).agg(agg.alias("_row"))
    return picked.select(*partition, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def with_run_date(payloads_table: DataFrame) -> DataFrame:
    """Payloads with the run they belong to: their own ``run_date``, else the date on which they were requested.

    A fetch states the run, because its retries can fall on a later day.
    """
    if "run_date" in payloads_table.columns:
        return payloads_table
    return payloads_table.withColumn("run_date", F.to_date("requested_at"))


# --- series -----------------------------------------------------------------------------------------------------

def counted_batches(batches: DataFrame) -> DataFrame:
    """Landed series requests that count: the highest attempt of each series,
    window and run date.

    Exact copies of one ``batch_id`` fall out with the other attempts.
    """
    return pick_one(with_run_date(batches), ["series_id", "window_start", "window_end", "run_date"], ["attempt", "batch_id"],
                    largest=True)


def decode_counted_series(counted: DataFrame) -> DataFrame:
    """Decoded points of counted requests, carrying what the load needs."""
    keep = ["batch_id", "series_id", "economy_id", "indicator", "series_group", "run_date", "landed_at"]
    return payloads.decode_series(counted.select(*keep, "http_status", "body"), keep)


def series_violations(decoded: DataFrame) -> DataFrame:
    """Every contract violation of decoded series points, all at once.

    A decode error (``bad_body``, ``bad_date``, ``bad_value``) is reported with
    its raw text; a point whose series id is not above 0 (``bad_code``) or whose
    indicator is missing (``no_indicator``) is reported too.  A point breaking
    several rules gives one row per rule.
    """
    point = F.col("position").isNotNull()
    failure = "struct<failure:string, raw_text:string>"
    candidates = F.array(
        F.when(F.col("error").isNotNull(), F.struct(
            F.col("error").alias("failure"),
            F.when(F.col("error") == "bad_date", F.col("raw_date"))
            .when(F.col("error") == "bad_value", F.col("raw_value")).alias("raw_text"))).cast(failure),
        F.when(point & ~F.coalesce(F.col("series_id") > 0, F.lit(False)),
               F.struct(F.lit("bad_code").alias("failure"), F.lit(None).cast("string").alias("raw_text"))),
        F.when(point & F.col("indicator").isNull(),
               F.struct(F.lit("no_indicator").alias("failure"), F.lit(None).cast("string").alias("raw_text"))),
    )
    return decoded.select("batch_id", "position", "economy_id", "series_group", "run_date",
                          F.inline(F.array_compact(candidates)))


def accepted_units(counted: DataFrame, violations: DataFrame, unit: list[str]) -> DataFrame:
    """Units with at least one counted payload and no violation."""
    return counted.select(*unit).distinct().join(violations.select(*unit).distinct(), unit, "left_anti")


def run_load_times(counted: DataFrame, stamp: str) -> DataFrame:
    """Load time of each run: the latest ``stamp`` among its counted payloads,
    the moment all of the run's data had arrived."""
    return counted.groupBy("run_date").agg(F.max(stamp).alias("load_time"))


def near_candidates(candidates: DataFrame, key: list[str], date: str) -> Column:
    """A filter on stored keys that holds for every candidate's key and skips most of the history.

    Entities (the key without ``date``) are put together by how far back their
    candidates reach, in powers of two of days.  Each of these bands (22 at most)
    gives one range of entities and dates, so the backfill of one entity does not
    widen the dates read for those that are up to date.  The ranges are plain
    comparisons, which Parquet statistics can use.
    """
    entity = [c for c in key if c != date]
    newest = candidates.agg(F.max(date)).first()[0]
    reach = candidates.groupBy(*entity).agg(F.min(date).alias("first"), F.max(date).alias("last")).where("first is not null")
    bands = reach.groupBy(F.floor(F.log2(F.datediff(F.lit(newest), "first") + F.lit(1)))).agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.min(c).alias(f"least_{c}") for c in entity], *[F.max(c).alias(f"most_{c}") for c in entity])
    near = F.lit(False)
    for row in bands.collect():
        within = F.col(date).between(F.lit(row["first"]), F.lit(row["last"]))
        for c in entity:
            within = within & F.col(c).between(F.lit(row[f"least_{c}"]), F.lit(row[f"most_{c}"]))
        near = near | within
    return near


def absent_keys(candidates: DataFrame, stored: DataFrame, key: list[str], date: str | None = None) -> DataFrame:
    """Candidate rows whose key is not stored yet.

    The stored table can be vast and the candidates are one landing's worth,
    so the stored keys are first cut down to those the candidates carry (a
    semi-join whose small side AQE broadcasts once it has measured it; a
    larger landing falls back to a shuffle join), and only that cut is
    anti-joined.  The stored table is scanned for its key columns only and is
    not shuffled whole while the landing stays small.  With ``date`` (a key
    column), the scan is first bounded by ``near_candidates``.
    """
    keys = stored.select(*key)
    if date is not None:
        keys = keys.where(near_candidates(candidates, key, date))
    wanted = candidates.select(*key).distinct()
    present = keys.join(wanted, key, "left_semi")
    return candidates.join(present, key, "left_anti")


@dataclass
class LoadResult:
    """Outcome of a load: rows to append, per-unit report and violations."""

    counted: DataFrame
    decoded: DataFrame
    violations: DataFrame
    sent: DataFrame
    inserted: DataFrame
    unit: list[str]
    inserted_unit: list[str]

    @property
    def report(self) -> DataFrame:
        """Per unit: ``rows_sent`` (0 when rejected), ``rows_inserted``, ``accepted``."""
        return _unit_report(self.counted, self.violations, self.sent, self.inserted, self.unit,
                            self.inserted_unit)

    def materialised(self) -> "LoadResult":
        """The same result with inserts and violations checkpointed.

        A load feeds several actions (append, report, gate); checkpointing to the
        shared folder makes the append and the report see the very same rows,
        and an executor loss does not lose them.  Build the load with
        ``cache=True`` so the payloads are not decoded again for each action.
        """
        return LoadResult(self.counted, self.decoded, self.violations.checkpoint(eager=True), self.sent,
                          self.inserted.checkpoint(eager=True), self.unit, self.inserted_unit)

    def release(self) -> None:
        self.decoded.unpersist()
        self.counted.unpersist()


def _cached(counted: DataFrame, decoded: DataFrame, cache: bool) -> tuple[DataFrame, DataFrame]:
    """Cache the counted and decoded payloads when the load feeds several actions.

    The cache is matched by plan, so every frame built on them uses it, and the
    payloads are parsed once.  A lost block is recomputed from lineage.
    """
    if cache:
        counted.persist()
        decoded.persist()
    return counted, decoded


def load_series(stored: DataFrame, batches: DataFrame, cache: bool = False, whole_history: bool = False) -> LoadResult:
    """Plan the insert-if-absent load of landed series payloads.

    ``inserted`` holds the new rows in stored-table layout plus ``run_date``;
    ``report`` has per economy, group and run: ``rows_sent`` (points of an
    accepted unit, 0 when rejected), ``rows_inserted`` and ``accepted``.
    With ``cache`` the payloads are decoded once for all uses (call
    ``release`` afterwards).  With ``whole_history`` the payloads hold about as
    much as the stored table, so all stored keys are compared with them at once.
    """
    counted = counted_batches(batches)
    counted, decoded = _cached(counted, decode_counted_series(counted), cache)
    return _series_from_decoded(stored, counted, decoded, whole_history)


def _series_from_decoded(stored: DataFrame, counted: DataFrame, decoded: DataFrame, whole_history: bool = False) -> LoadResult:
    violations = series_violations(decoded)
    accepted = accepted_units(counted, violations, SERIES_UNIT)
    points = (decoded.where(F.col("position").isNotNull())
              .join(accepted.withColumn("_ok", F.lit(True)), SERIES_UNIT, "left"))
    sendable = points.where(F.col("_ok")).drop("_ok")
    if whole_history:
        fresh = sendable.join(stored.select(*SERIES_KEY), SERIES_KEY, "left_anti")
    else:
        fresh = absent_keys(sendable, stored, SERIES_KEY, "obs_date")
    winners = pick_one(fresh, SERIES_KEY, ["run_date", "landed_at", "batch_id", "position"])
    inserted = (
        winners.join(run_load_times(counted, "landed_at"), "run_date", "left")
        .select("series_id", "economy_id", "indicator", "series_group", "obs_date",
                F.col("value").cast(schemas.VALUE_TYPE).alias("value"),
                F.col("load_time").alias("ingested_at"), "run_date")
    )
    return LoadResult(counted, decoded, violations, sendable, inserted, SERIES_UNIT, ["economy_id", "series_group"])


def _unit_report(counted: DataFrame, violations: DataFrame, sent: DataFrame, inserted: DataFrame,
                 unit: list[str], inserted_unit: list[str]) -> DataFrame:
    units = counted.select(*unit).distinct()
    rejected = violations.select(*unit).distinct().withColumn("_rejected", F.lit(True))
    sent_counts = sent.groupBy(*unit).agg(F.count(F.lit(1)).alias("rows_sent"))
    inserted_counts = inserted.groupBy(*inserted_unit, "run_date").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return (
        units.join(rejected, unit, "left").join(sent_counts, unit, "left").join(inserted_counts, unit, "left")
        .select(*unit, F.coalesce("rows_sent", F.lit(0)).alias("rows_sent"),
                F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
                F.col("_rejected").isNull().alias("accepted"))
    )


# --- surveys ----------------------------------------------------------------------------------------------------

def counted_pages(pages: DataFrame) -> DataFrame:
    """Survey pages that count: the highest attempt of each economy, run date
    and page offset."""
    return pick_one(with_run_date(pages), ["economy_id", "run_date", "page_skip"], ["attempt", "request_id"], largest=True)


def decode_counted_survey(counted: DataFrame) -> DataFrame:
    keep = ["request_id", "economy_id", "page_skip", "page_top", "attempt", "run_date", "requested_at"]
    decoded = payloads.decode_survey(
        counted.select(*keep, payloads.filter_start(F.col("filter")).alias("filter_start"), "body"),
        keep + ["filter_start"])
    return decoded


def survey_violations(decoded: DataFrame) -> DataFrame:
    """Every contract violation of decoded survey pages.

    A page without a value array (``bad_body``), an item without a readable
    date (``no_date``), and a canonical item without a median (``no_median``).
    Mean and respondents are not checked.
    """
    bad = (
        F.col("error").isin("bad_body", "no_date")
        | ((F.col("error") == "no_median") & payloads.is_canonical())
    )
    return decoded.where(bad).select("request_id", "position", "economy_id", "run_date",
                                     F.col("error").alias("failure"))


def load_surveys(stored: DataFrame, pages: DataFrame, cache: bool = False) -> LoadResult:
    """Plan the insert-if-absent load of landed survey pages.

    Canonical answers of accepted economy-runs become rows tagged with the
    staged indicator and horizon; numbers are rounded half away from zero to 4
    places.  The first answer per key by request time, request id and item
    position wins, unless the key is already stored.
    """
    counted = counted_pages(pages)
    counted, decoded = _cached(counted, decode_counted_survey(counted), cache)
    violations = survey_violations(decoded)
    accepted = accepted_units(counted, violations, SURVEY_UNIT)
    kept = (payloads.canonical_answers(decoded)
            .join(accepted.withColumn("_ok", F.lit(True)), SURVEY_UNIT, "left")
            .where(F.col("_ok")).drop("_ok"))
    rows = kept.select(
        "economy_id", F.lit(settings.FORECAST_INDICATOR).alias("indicator"),
        F.lit(settings.FORECAST_HORIZON).alias("horizon"), "survey_date",
        F.col("median").try_cast(schemas.VALUE_TYPE).alias("median"),
        F.col("mean").try_cast(schemas.VALUE_TYPE).alias("mean"),
        F.col("respondents").cast("int").alias("respondents"),
        "run_date", "requested_at", "request_id", "position",
    )
    fresh = absent_keys(rows, stored, SURVEY_KEY, "survey_date")
    winners = pick_one(fresh, SURVEY_KEY, ["run_date", "requested_at", "request_id", "position"])
    inserted = (
        winners.join(run_load_times(counted, "requested_at"), "run_date", "left")
        .select(*schemas.SURVEY_COLUMNS[:-1], F.col("load_time").alias("ingested_at"), "run_date")
    )
    return LoadResult(counted, decoded, violations, kept, inserted, SURVEY_UNIT, ["economy_id"])


# --- reports over landed payloads -------------------------------------------------------------------------------

def failed_fetches(batches: DataFrame) -> DataFrame:
    """Request windows whose highest attempt in a run did not deliver a JSON
    array with status 200, so their period is missing rather than empty.

    An array that came with another status is reported as ``truncated``.
    """
    with_run = with_run_date(batches)
    window = ["series_id", "window_start", "window_end", "run_date"]
    last = F.struct(F.col("attempt"), F.col("batch_id"), F.col("http_status"), F.col("body"))
    per_window = with_run.groupBy(*window).agg(
        F.max("economy_id").alias("economy_id"),
        F.max("series_group").alias("series_group"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max(last).alias("last"),
    )
    kind = payloads.body_kind(F.col("last.body"))
    ok = (F.col("last.http_status") == 200) & (kind == "array")
    return per_window.where(~ok).select(
        *window, "economy_id", "series_group", "attempts",
        F.col("last.http_status").alias("last_status"),
        F.when(kind == "array", F.lit("truncated")).otherwise(kind).alias("last_body_kind"))


def page_chains(pages: DataFrame) -> DataFrame:
    """Completeness of each survey request chain per economy and run.

    Counted pages must have offsets 0, top, 2 x top, ... without a gap, every
    page a value array, every page but the last exactly ``top`` items and the
    last fewer.
    """
    counted = counted_pages(pages)
    per_page = counted.select("economy_id", "run_date", "page_skip", "page_top", payloads.page_items(F.col("body")).alias("n_items"))
    chains = per_page.groupBy("economy_id", "run_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("long").alias("items"),
        F.max("page_skip").alias("last_skip"),
        F.min("page_skip").alias("_first_skip"),
        F.count_if(F.col("n_items").isNull()).alias("_bad_pages"),
        F.count_if(F.col("page_top") <= 0).alias("_bad_tops"),
        F.count_if(F.try_mod("page_skip", "page_top") != 0).alias("_off_grid"),
        F.max_by("n_items", "page_skip").alias("_last_items"),
        F.max_by("page_top", "page_skip").alias("_last_top"),
        F.count_if(F.col("n_items") != F.col("page_top")).alias("_short_pages"),
        F.max("page_top").alias("_top"),
        F.min("page_top").alias("_min_top"),
    )
    complete = (
        (F.col("_first_skip") == 0) & (F.col("_bad_pages") == 0) & (F.col("_bad_tops") == 0)
        & (F.col("_off_grid") == 0) & (F.col("_top") == F.col("_min_top"))
        & (F.col("pages") == F.try_divide("last_skip", "_top") + 1)
        & (F.col("_last_items") < F.col("_last_top"))
        & (F.col("_short_pages") == 1)
    )
    return chains.select("economy_id", "run_date", "pages", "items", "last_skip",
                         F.coalesce(complete, F.lit(False)).alias("complete"))
