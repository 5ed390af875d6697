"""Multi-step batch ETL jobs."""
