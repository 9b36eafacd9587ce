"""Data quality checks, repairs and audits for raw inputs and stored tables."""
