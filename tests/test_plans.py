"""Physical-plan checks: pruning, partial top-k, and where Python runs."""

from __future__ import annotations

import datetime as dt

from filinglens import jobs
from filinglens.operators import messages, reports
from filinglens.session import scratch_path
from filinglens.sources import history
from filinglens.sources.pages import fetched_on, scan_feed_pages
from tests.builders import AS_OF, DAY_ROWS, stored_trades
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonMapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def stored_history(spark):
    path = scratch_path(spark, "test-plan-history")
    history.write_history(stored_trades(spark, DAY_ROWS), path)
    return history.scan_transactions(spark, path)


def test_single_day_reports_prune_to_the_day_partition(spark):
    trades = stored_history(spark)
    plan = plan_of(reports.top_buy(trades, AS_OF))
    assert "PartitionFilters: [isnotnull(notification_day" in plan
    assert str(AS_OF - dt.timedelta(days=1)) in plan


def test_rankings_keep_k_rows_per_day_before_the_shuffle(spark):
    plan = plan_of(reports.top_sells(stored_history(spark)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_net_buying_is_one_aggregate_without_a_join(spark):
    plan = plan_of(reports.net_values(jobs.trades(spark, data_dir("sf0.01"))))
    assert "Join" not in plan
    assert plan.count("FileScan") == 1


def test_report_scans_read_only_the_columns_they_use(spark):
    plan = plan_of(reports.transaction_type_counts(jobs.trades(spark, data_dir("sf0.01"))))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "owner" not in scan and "url" not in scan


def test_only_the_page_reader_runs_python(spark):
    folder = data_dir("sf0.01")
    for df in (reports.top_buys(jobs.trades(spark, folder)),
               messages.digest_history(jobs.trades(spark, folder)),
               jobs.convert_scraped_rows(spark, folder),
               jobs.reject_summary(spark, folder)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
    assert "MapInArrow" in plan_of(jobs.extract_table_rows(spark, folder))


def test_page_choice_reads_metadata_and_pushes_the_day_range(spark):
    folder = data_dir("sf0.01")
    pages = jobs.feed_pages(spark, folder)
    plan = plan_of(scan_feed_pages(fetched_on(pages, dt.date(2025, 2, 20))))
    assert "GreaterThanOrEqual(fetched_at" in plan and "LessThan(fetched_at" in plan
