"""The command line runs a job and writes its result."""

from monthwise.__main__ import JOBS, main


def test_cli_lists_and_runs_a_job(spark, small_dir, scratch, capsys):
    assert main(["--list"]) == 0
    assert "macro_panel" in capsys.readouterr().out
    assert main(["annualized_overnight_rate", small_dir, f"{scratch}/out", "--as-of", "2026-12-15"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
    assert len(JOBS) >= 50
