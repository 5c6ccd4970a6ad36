"""Multi-step jobs: ingestion, incremental loads, reports and the dashboard."""
