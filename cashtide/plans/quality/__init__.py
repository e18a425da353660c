"""Data quality checks for source data issues that silently affect the forecast."""
