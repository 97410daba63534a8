"""ETL jobs: ingestion, change tracking and the daily refresh."""
