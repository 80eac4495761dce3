"""Command line: run one job over a warehouse folder and write its result.

    python -m monthwise macro_panel /data/warehouse /data/marts/macro_panel --as-of 2026-12-15
    python -m monthwise --list

The result is written as Parquet to the output folder (replaced whole).  The
session comes from ``spark-submit`` when run there, or a local one otherwise.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from monthwise.plans import dashboards, ingestion, marts, positions, profiles, quality, readouts
from monthwise.streaming import landing, refresh

JOBS = {
    fn.__name__: fn
    for fn in (
        marts.aligned_monthly, marts.macro_panel, marts.single_economy_panel, marts.trend_moving_averages,
        marts.forecast_vs_actual, marts.forecast_accuracy, marts.month_end_forecast, marts.monthly_series_summary,
        marts.annualized_overnight_rate, marts.series_staging, marts.survey_staging, marts.trailing_compounded_12m,
        marts.forward_compounded_12m, marts.percent_change_by_series, marts.moving_averages_by_series,
        ingestion.series_payload_decode, ingestion.survey_payload_decode, ingestion.survey_canonical_filter,
        ingestion.series_contract_violations, ingestion.survey_contract_violations, ingestion.failed_fetch_report,
        ingestion.survey_page_chains, ingestion.resume_dates, ingestion.request_windows, ingestion.catalog_load,
        ingestion.series_of_group, ingestion.series_incremental_load, ingestion.survey_incremental_load,
        ingestion.ingestion_quality_gate, ingestion.daily_ingestion_run, ingestion.ignored_revisions,
        quality.quality_suite, quality.not_null_violations, quality.unique_violations,
        quality.observation_key_duplicates, quality.accepted_values_violations, quality.orphan_indicators,
        quality.range_violations, quality.negative_policy_rate_months, quality.source_freshness,
        quality.transform_run, profiles.series_coverage, profiles.series_staleness, profiles.series_monthly_gaps,
        dashboards.ytd_inflation, dashboards.overnight_vs_target_gap, dashboards.recent_panel_slice,
        dashboards.recent_scored_forecasts, dashboards.current_value_cards, dashboards.credit_analysis,
        dashboards.policy_spread_correlation, landing.stream_series_landing, landing.stream_survey_landing,
        refresh.refresh_on_arrival, readouts.policy_rate_cycles, readouts.cash_and_dollar_returns, readouts.weekly_survey_readout,
        readouts.regional_comparison, readouts.indicator_lead_lag, positions.source_positions,
    )
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="monthwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("warehouse", nargs="?", help="warehouse folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="folder the result is written to")
    parser.add_argument("--as-of", help="reporting date (sets monthwise.as_of)")
    parser.add_argument("--now", help="freshness instant (sets monthwise.now)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.job not in JOBS or not args.warehouse or not args.output:
        parser.error("need a known job, a warehouse folder and an output folder")
    spark = SparkSession.builder.appName(f"monthwise-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set("monthwise.as_of", args.as_of)
    if args.now:
        spark.conf.set("monthwise.now", args.now)
    JOBS[args.job](spark, args.warehouse).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
