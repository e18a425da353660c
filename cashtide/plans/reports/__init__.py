"""Reports for treasury and collections."""
