"""Jobs that ingest operational tables and fraud labels into the data lake."""
