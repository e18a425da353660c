"""Structured Streaming jobs that keep tables up to date between weekly batch runs.

Ledger updates can arrive arbitrarily late and must not be dropped, so these jobs set no watermark
by default. State is stored in RocksDB and in tables, both under the job's folder.
"""
