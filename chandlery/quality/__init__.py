"""Data quality checks and a check suite runner."""
