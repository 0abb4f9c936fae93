"""Every table-level job equals its SQL statement, run by DuckDB."""

from __future__ import annotations

import os

import pytest

from filinglens import jobs
from filinglens.operators import audit, convert, insiders, messages, reports, signals
from filinglens.sources import history, pages
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "transaction_type_count": (jobs.transaction_type_count, reports.TRANSACTION_TYPE_COUNT_SQL),
    "relationship_count": (jobs.relationship_count, reports.RELATIONSHIP_COUNT_SQL),
    "net_value_by_ticker": (jobs.net_value_by_ticker, reports.NET_VALUE_BY_TICKER_SQL),
    "top_buy": (jobs.top_buy, reports.TOP_BUY_SQL),
    "top_sell": (jobs.top_sell, reports.TOP_SELL_SQL),
    "buy_tickers": (jobs.buy_tickers, reports.BUY_TICKERS_SQL),
    "sale_tickers": (jobs.sale_tickers, reports.SALE_TICKERS_SQL),
    "transaction_type_count_history": (jobs.transaction_type_count_history,
                                       reports.TRANSACTION_TYPE_COUNT_HISTORY_SQL),
    "relationship_count_history": (jobs.relationship_count_history,
                                   reports.RELATIONSHIP_COUNT_HISTORY_SQL),
    "side_value_by_ticker": (jobs.side_value_by_ticker, reports.SIDE_VALUE_BY_TICKER_SQL),
    "net_value_by_ticker_history": (jobs.net_value_by_ticker_history,
                                    reports.NET_VALUE_BY_TICKER_HISTORY_SQL),
    "top_buy_history": (jobs.top_buy_history, reports.TOP_BUY_HISTORY_SQL),
    "top_sell_history": (jobs.top_sell_history, reports.TOP_SELL_HISTORY_SQL),
    "side_tickers_history": (jobs.side_tickers_history, reports.SIDE_TICKERS_HISTORY_SQL),
    "summary_message": (jobs.summary_message, messages.SUMMARY_MESSAGE_SQL),
    "top_buy_message": (jobs.top_buy_message, messages.TOP_BUY_MESSAGE_SQL),
    "top_sell_message": (jobs.top_sell_message, messages.TOP_SELL_MESSAGE_SQL),
    "daily_digest": (jobs.daily_digest, messages.DAILY_DIGEST_SQL),
    "digest_history": (jobs.digest_history, messages.DIGEST_HISTORY_SQL),
    "ticker_link": (jobs.ticker_link, messages.TICKER_LINK_SQL),
    "screener_link": (jobs.screener_link, messages.SCREENER_LINK_SQL),
    "duplicate_load_audit": (jobs.duplicate_load_audit, audit.DUPLICATE_LOAD_AUDIT_SQL),
    "dedupe_transactions": (jobs.dedupe_transactions, audit.DEDUPE_TRANSACTIONS_SQL),
    "missing_report_days": (jobs.missing_report_days, audit.MISSING_REPORT_DAYS_SQL),
    "reject_summary": (jobs.reject_summary, audit.REJECT_SUMMARY_SQL),
    "ingest_reconciliation": (jobs.ingest_reconciliation, audit.INGEST_RECONCILIATION_SQL),
    "parse_trade_date": (jobs.parse_trade_date, convert.PARSE_TRADE_DATE_SQL),
    "parse_filing_time": (jobs.parse_filing_time, convert.PARSE_FILING_TIME_SQL),
    "parse_cost": (jobs.parse_cost, convert.PARSE_COST_SQL),
    "parse_grouped_ints": (jobs.parse_grouped_ints, convert.PARSE_GROUPED_INTS_SQL),
    "normalize_side": (jobs.normalize_side, convert.NORMALIZE_SIDE_SQL),
    "convert_scraped_rows": (jobs.convert_scraped_rows, convert.CONVERT_SCRAPED_ROWS_SQL),
    "reject_malformed_rows": (jobs.reject_malformed_rows, convert.REJECT_MALFORMED_ROWS_SQL),
    "filter_last_day": (jobs.filter_last_day, convert.FILTER_LAST_DAY_SQL),
    "check_constraints": (jobs.check_constraints, convert.CHECK_CONSTRAINTS_SQL),
    "scan_feed_pages": (jobs.scan_feed_pages, pages.SCAN_FEED_PAGES_SQL),
    "feed_completeness": (jobs.feed_completeness, pages.FEED_COMPLETENESS_SQL),
    "scan_transactions": (jobs.scan_transactions, history.SCAN_TRANSACTIONS_SQL),
    "read_load_marker": (jobs.read_load_marker, jobs.READ_LOAD_MARKER_SQL),
    "skip_header_row": (jobs.skip_header_row, convert.SKIP_HEADER_ROW_SQL),
    "project_transactions": (jobs.project_transactions, convert.PROJECT_TRANSACTIONS_SQL),
    "filter_report_day": (jobs.filter_report_day, reports.FILTER_REPORT_DAY_SQL),
    "filter_side": (jobs.filter_side, reports.FILTER_SIDE_SQL),
    "cluster_buys": (jobs.cluster_buys, signals.CLUSTER_BUYS_SQL),
    "holdings_breaks": (jobs.holdings_breaks, insiders.HOLDINGS_BREAKS_SQL),
    "amended_filings": (jobs.amended_filings, insiders.AMENDED_FILINGS_SQL),
    "late_filings": (jobs.late_filings, insiders.LATE_FILINGS_SQL),
    "buying_streaks": (jobs.buying_streaks, insiders.BUYING_STREAKS_SQL),
    "role_title_variants": (jobs.role_title_variants, audit.ROLE_TITLE_VARIANTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql_statement(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(job(spark, folder), folder, sql)
