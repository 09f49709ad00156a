import os

import pytest

from partner_ledger.__main__ import main


def test_cli_writes_a_job_and_commits_a_run(spark, small_dir, tmp_path):
    out = str(tmp_path / "stats")
    main(["write", "booking_stats", small_dir, out])
    assert spark.read.parquet(out).count() == 1
    run = str(tmp_path / "run")
    main(["commit", "alerts", small_dir, run, "--run-ts", "2026-03-10T12:00:00"])
    assert os.path.isdir(os.path.join(run, "_manifest"))


def test_cli_rejects_unknown_names(small_dir):
    with pytest.raises(SystemExit):
        main(["show", "Ledger", small_dir])
    with pytest.raises(SystemExit):
        main(["commit", "nothing", small_dir, "/nonexistent-target"])
