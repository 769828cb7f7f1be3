"""Data quality checks and audits for topics, source constraints and cross-layer reconciliation."""
