"""The command line writes named results and rejects unknown job names."""

import os
import tempfile

import pytest

from ledgerlens.__main__ import available_jobs, main


def test_cli_writes_results(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "out")
    main([os.path.join(data_root, "sf0.001"), out, "cross_sell_actions", "season_summary"])
    assert spark.read.parquet(os.path.join(out, "cross_sell_actions.parquet")).count() >= 1
    assert spark.read.parquet(os.path.join(out, "season_summary.parquet")).count() == 1


def test_cli_rejects_unknown_jobs(data_root):
    assert "prioritize_actions" in available_jobs() and "_items" not in available_jobs()
    with pytest.raises(SystemExit):
        main([os.path.join(data_root, "sf0.001"), "/nonexistent-out", "no_such_job"])
