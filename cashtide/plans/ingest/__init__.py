"""CSV export ingestion and forecast input preparation."""
