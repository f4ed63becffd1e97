"""Spark jobs for a payments warehouse: ingestion, star schema, quality tests, features, fraud."""
