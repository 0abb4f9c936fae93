"""The command line runs the daily job and reports what it did."""

from __future__ import annotations

import json

from filinglens.__main__ import main
from filinglens.session import scratch_path
from tests.conftest import data_dir


def test_daily_run_then_a_refused_rerun(spark, capsys):
    root = scratch_path(spark, "test-cli")
    args = ["daily-run", "--pages", f"{data_dir('sf0.01')}/feed_pages.parquet",
            "--history", f"{root}/history", "--marker", f"{root}/marker",
            "--digest", f"{root}/digest", "--as-of", "2025-03-06"]
    assert main(args) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["status"] == "stored" and first["rows"] > 0 and first["marker"] == "2025-03-05"
    assert main(args) == 1
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert second["status"] == "already_loaded"
