"""filinglens: insider-trade filings as Spark jobs.

The library turns landed listing pages of insider stock trades into typed
trade rows, stores them in a Parquet history partitioned by filing day, and
computes the daily reports (totals by trade type and insider role, net
buying rankings, distinct tickers, ready-to-publish message texts) for one
day or for the whole history at once.

Sub-packages:

* ``functions``  column expressions: cell cleaning, parsing, links
* ``sources``    readers and writers of the four tables
* ``operators``  DataFrame transforms: extraction, conversion, reports, audits
* ``plans``      multi-step jobs: ingest, load, daily run, backfill, archive load
* ``streaming``  Structured Streaming upkeep of the history from landed pages
* ``jobs``       table-level entry points taking (spark, data_dir)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
