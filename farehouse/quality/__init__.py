"""Read-only data quality checks and audits for every layer."""
