"""Incremental maintenance of stored tables from change feed batches."""
