"""Composite batch dataflows: the ETL job, the drain, the backfill."""
