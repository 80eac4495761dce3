"""Ingestion jobs: decode landed payloads, check contracts, load, gate.

A stored table is its base Parquet dataset plus the folder a load appends to;
readers see both as one table.  Loads only append keys that are absent, so a
replay of the same landed payloads appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise import settings
from monthwise.operators import loading
from monthwise.operators.sinks import append_rows
from monthwise.session import ensure_checkpoint_dir, new_work_dir
from monthwise.sources import catalog as catalog_source
from monthwise.sources import payloads, planning
from monthwise.sources.commits import CommittedTables
from monthwise.sources.tables import Warehouse, existing_folders, read_table


# --- decode and contract reports ----------------------------------------------------------------------------------

def series_payload_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed points of every landed series payload, with raw text and errors."""
    batches = Warehouse(spark, base_dir).batches.dropDuplicates(["batch_id"])
    return payloads.decode_series(batches, ["batch_id", "series_id"])


def survey_payload_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed items of every landed survey page, with errors."""
    decoded = payloads.decode_survey(Warehouse(spark, base_dir).pages)
    return decoded.select("request_id", "position", "economy_id", "page_skip", "attempt", "indicador", "data_text",
                          "survey_date", "suavizada", "base_calculo", "median", "mean", "respondents", "error")


def survey_canonical_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical survey answers of every landed page."""
    pages = Warehouse(spark, base_dir).pages
    decoded = payloads.decode_survey(
        pages.select("request_id", "economy_id", "page_skip", "attempt",
                     payloads.filter_start(F.col("filter")).alias("filter_start"), "body"),
        ["request_id", "economy_id", "page_skip", "attempt", "filter_start"])
    return payloads.canonical_answers(decoded).select(
        "request_id", "position", "economy_id", "survey_date", "median", "mean", "respondents")


def series_contract_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contract violation of the counted series payloads."""
    counted = loading.counted_batches(Warehouse(spark, base_dir).batches)
    return loading.series_violations(loading.decode_counted_series(counted)).select(
        "batch_id", "position", "economy_id", "series_group", "run_date", "failure", "raw_text")


def survey_contract_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contract violation of the counted survey pages."""
    counted = loading.counted_pages(Warehouse(spark, base_dir).pages)
    return loading.survey_violations(loading.decode_counted_survey(counted))


def failed_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request windows whose fetch never succeeded in a run."""
    return loading.failed_fetches(Warehouse(spark, base_dir).batches)


def survey_page_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness of each economy's survey page chain per run."""
    return loading.page_chains(Warehouse(spark, base_dir).pages)


# --- planning -------------------------------------------------------------------------------------------------------

def resume_dates(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Inclusive resume date per economy and source."""
    wh = Warehouse(spark, base_dir)
    return planning.resume_dates(wh.economies, wh.observations, wh.surveys, settings.as_of_of(spark, as_of))


def request_windows(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Request windows of every active series up to the reporting date."""
    wh = Warehouse(spark, base_dir)
    as_of = settings.as_of_of(spark, as_of)
    resume = planning.resume_dates(wh.economies, wh.observations, wh.surveys, as_of)
    return planning.request_windows(wh.registry, resume, as_of)


def catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator dimension, typed and checked."""
    return catalog_source.catalog_load(spark, base_dir)


def series_of_group(spark: SparkSession, base_dir: str, group: str = "juros") -> DataFrame:
    """Observations of the series registered in one group."""
    wh = Warehouse(spark, base_dir)
    return catalog_source.series_of_group(wh.observations, wh.registry, wh.catalog, group)


# --- loads ----------------------------------------------------------------------------------------------------------

def _stored_paths(spark: SparkSession, extra_stored: list[str] | None, appended_path: str) -> list[str]:
    paths = [p for p in (extra_stored or []) if p != appended_path]
    return paths + existing_folders(spark, [appended_path])


@dataclass
class SeriesLoad:
    table: DataFrame
    result: loading.LoadResult
    appended_path: str


def load_series_into(spark: SparkSession, base_dir: str, batches: DataFrame, appended_path: str,
                     extra_stored: list[str] | None = None) -> SeriesLoad:
    """Load landed series payloads into the stored observations.

    The stored table is the warehouse's ``observations`` plus the Parquet
    folders in ``extra_stored`` plus ``appended_path`` itself once it exists;
    new rows are appended to ``appended_path``.  Because the target folder
    counts as stored, retrying a load into it appends nothing twice.  Returns
    the stored table as it is afterwards.
    """
    ensure_checkpoint_dir(spark)
    paths = _stored_paths(spark, extra_stored, appended_path)
    stored = read_table(spark, base_dir, "observations", *paths)
    result = loading.load_series(stored, batches, cache=True).materialised()
    append_rows(result.inserted.drop("run_date"), appended_path)
    table = read_table(spark, base_dir, "observations", *_stored_paths(spark, extra_stored, appended_path))
    return SeriesLoad(table, result, appended_path)


def load_surveys_into(spark: SparkSession, base_dir: str, pages: DataFrame, appended_path: str,
                      extra_stored: list[str] | None = None) -> SeriesLoad:
    """Load landed survey pages into the stored forecast surveys (retries append nothing twice)."""
    ensure_checkpoint_dir(spark)
    paths = _stored_paths(spark, extra_stored, appended_path)
    stored = read_table(spark, base_dir, "forecast_surveys", *paths)
    result = loading.load_surveys(stored, pages, cache=True).materialised()
    append_rows(result.inserted.drop("run_date"), appended_path)
    table = read_table(spark, base_dir, "forecast_surveys", *_stored_paths(spark, extra_stored, appended_path))
    return SeriesLoad(table, result, appended_path)


def outcome_tables(result: loading.LoadResult, table: str) -> dict[str, DataFrame]:
    """All that a load writes: new rows with their run and the newest of each source, its report and violations, and unreadable bodies."""
    key = result.violations.columns[0]
    unread = result.violations.where("failure = 'bad_body'").select(key)
    return {table: result.inserted, f"{table}_newest": planning.newest_stored(result.inserted), f"{table}_report": result.report,
            f"{table}_violations": result.violations, f"{table}_quarantine": result.counted.join(unread, key, "left_semi")}


@dataclass
class LoadedLanding:
    """What loading one landing did: the stored table before and after it, its new rows with their run, and its report."""

    before: DataFrame
    table: DataFrame
    inserted: DataFrame
    report: DataFrame


def landing_name(landed: DataFrame, key: str) -> str:
    """A name that the same payloads always get, however often each has landed."""
    count, total = landed.select(key).distinct().agg(F.count("*"), F.sum(F.xxhash64(key).cast("decimal(38,0)"))).first()
    return f"{count}-{int(total or 0) % (1 << 64):x}"


def load_landing(spark: SparkSession, base_dir: str, table: str, landed: DataFrame, work_dir: str) -> LoadedLanding:
    """Load landed payloads into ``observations`` or ``forecast_surveys``.

    New rows, report, violations and unreadable bodies are written below
    ``work_dir`` as one step.  A load that was stopped counts as not begun, and
    the same landing is loaded once, so running it again leaves each row and
    report line once.
    """
    ensure_checkpoint_dir(spark)
    tables = CommittedTables(spark, work_dir)
    step = f"{table}-{landing_name(landed, landed.columns[0])}"
    before = read_table(spark, base_dir, table, *tables.folders(table, before=step))
    if step not in tables.steps():
        load = loading.load_series if table == "observations" else loading.load_surveys
        result = load(before, landed, cache=True).materialised()
        tables.commit(step, **outcome_tables(result, table))
        result.release()
    after = read_table(spark, base_dir, table, *tables.folders(table))
    return LoadedLanding(before, after, tables.written_by(step, table), tables.written_by(step, f"{table}_report"))


def series_incremental_load(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the landed series payloads; returns the whole stored table afterwards."""
    work = work_dir or new_work_dir(spark, "series-load")
    return load_landing(spark, base_dir, "observations", Warehouse(spark, base_dir).batches, work).table


def survey_incremental_load(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the landed survey pages; returns the whole stored table afterwards."""
    work = work_dir or new_work_dir(spark, "survey-load")
    return load_landing(spark, base_dir, "forecast_surveys", Warehouse(spark, base_dir).pages, work).table


# --- gate -----------------------------------------------------------------------------------------------------------

def quality_gate(report: DataFrame, inserted: DataFrame, stored_before: DataFrame, registry: DataFrame) -> DataFrame:
    """Coverage gate per economy and run with landed series payloads.

    Passes when the economy's accepted series units of the run sent rows and
    every group in which it has an active series holds stored data after that
    run's load.  ``report`` has one row per unit (economy, group, run) with a
    counted payload; insert rows carry ``run_date``; stored rows count from the
    start.
    """
    economy_runs = report.select("economy_id", "run_date").distinct()
    required = registry.where(F.col("active")).select("economy_id", "series_group").distinct()
    available = (
        stored_before.select("economy_id", "series_group").distinct()
        .withColumn("available_from", F.lit("0001-01-01").cast("date"))
        .unionByName(inserted.groupBy("economy_id", "series_group")
                     .agg(F.min("run_date").alias("available_from")))
        .groupBy("economy_id", "series_group").agg(F.min("available_from").alias("available_from"))
    )
    missing = (
        economy_runs.join(required, "economy_id", "inner")
        .join(available, ["economy_id", "series_group"], "left")
        .where(F.col("available_from").isNull() | (F.col("available_from") > F.col("run_date")))
        .groupBy("economy_id", "run_date")
        .agg(F.sort_array(F.collect_set("series_group")).alias("empty_groups"))
    )
    sent = (report.where(F.col("accepted")).groupBy("economy_id", "run_date")
            .agg(F.sum("rows_sent").alias("series_sent")))
    gate = (economy_runs.join(sent, ["economy_id", "run_date"], "left")
            .join(missing, ["economy_id", "run_date"], "left"))
    empty = F.coalesce(F.col("empty_groups"), F.array().cast("array<string>"))
    series_sent = F.coalesce(F.col("series_sent"), F.lit(0)).cast("long")
    return gate.select("economy_id", "run_date", series_sent.alias("series_sent"), empty.alias("empty_groups"),
                       ((series_sent > 0) & (F.size(empty) == 0)).alias("passed"))


def ingestion_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage gate per economy and run of the landed series payloads."""
    wh = Warehouse(spark, base_dir)
    result = loading.load_series(wh.observations, wh.batches)
    return quality_gate(result.report, result.inserted, wh.observations, wh.registry)


def run_dates(batches: DataFrame, pages: DataFrame) -> list:
    """The distinct run dates of the landed payloads (a handful of days)."""
    runs = (batches.select(F.to_date("requested_at").alias("run_date"))
            .unionByName(pages.select(F.to_date("requested_at").alias("run_date"))).distinct())
    return sorted(r.run_date for r in runs.collect())


def emit_signals(spark: SparkSession, signals: DataFrame, path: str) -> None:
    """Append refresh signals that are not there yet, so a retried run emits each once."""
    existing = existing_folders(spark, [path])
    if existing:
        signals = signals.join(spark.read.parquet(path), ["economy_id", "run_date"], "left_anti")
    append_rows(signals.checkpoint(eager=True), path)


def daily_ingestion_run(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole daily ingestion: every group and the survey for every run.

    Series units and survey economy-runs commit independently: a rejected one
    appends nothing and undoes no other.  Economy-runs whose coverage gate
    passed get a refresh signal row in ``<work_dir>/refresh_signals``.
    Returns one report row per economy, run and source.
    """
    wh = Warehouse(spark, base_dir)
    work = work_dir or new_work_dir(spark, "daily-ingestion")
    series = load_landing(spark, base_dir, "observations", wh.batches, work)
    surveys = load_landing(spark, base_dir, "forecast_surveys", wh.pages, work)
    gate = quality_gate(series.report, series.inserted, series.before, wh.registry)

    runs = run_dates(wh.batches, wh.pages)
    run_col = F.explode(F.array(*[F.lit(r) for r in runs])).alias("run_date")
    expected_series = (wh.registry.where(F.col("active")).select("economy_id", F.col("series_group").alias("source"))
                       .distinct().select("*", run_col))
    series_report = series.report.select(
        "economy_id", F.col("series_group").alias("source"), "run_date", "rows_sent", "rows_inserted", "accepted")
    series_rows = expected_series.join(series_report, ["economy_id", "source", "run_date"], "left")
    survey_rows = surveys.report.select(
        "economy_id", F.lit(settings.SURVEY_SOURCE).alias("source"), "run_date", "rows_sent", "rows_inserted",
        "accepted")
    rows = series_rows.unionByName(survey_rows)
    out = rows.join(gate.select("economy_id", "run_date", "passed"), ["economy_id", "run_date"], "left").select(
        "economy_id", "run_date", "source",
        F.coalesce("rows_sent", F.lit(0)).cast("long").alias("rows_sent"),
        F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
        F.when(F.col("accepted") == F.lit(False), F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
        F.coalesce("passed", F.lit(False)).alias("gate_passed"),
    )
    out = out.checkpoint(eager=True)
    signals = gate.where(F.col("passed")).select("economy_id", "run_date")
    emit_signals(spark, signals, f"{work}/refresh_signals")
    return out


def revisions_of(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Landed points of accepted units whose key is stored with another value.

    The load keeps the first write of a key, so a revised value (or a value for
    a key stored as NULL, or NULL for a stored value) is never applied.  These
    rows show what the source revised, for review.
    """
    result = loading.load_series(stored, batches)
    landed = result.sent.select("series_id", "obs_date", "economy_id", "indicator", "batch_id", "position",
                                "run_date", F.col("value").alias("landed_value"))
    keys = landed.select("series_id", "obs_date").distinct()
    held = (stored.select("series_id", "obs_date", F.col("value").alias("stored_value"))
            .join(keys, ["series_id", "obs_date"], "left_semi"))
    return (landed.join(held, ["series_id", "obs_date"], "inner")
            .where(~F.col("landed_value").eqNullSafe(F.col("stored_value")))
            .select("series_id", "obs_date", "economy_id", "indicator", "run_date", "batch_id", "position",
                    "stored_value", "landed_value"))


def ignored_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revised points in the landed payloads that the stored table keeps unchanged."""
    wh = Warehouse(spark, base_dir)
    return revisions_of(wh.observations, wh.batches)
