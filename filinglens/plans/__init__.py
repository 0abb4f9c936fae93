"""Multi-step jobs: ingest, load, daily run, backfill and archive loads."""
