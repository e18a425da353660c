"""Batch jobs and reports.

Each has an entry point ``(spark, data_dir, ...)`` that reads the accounting data in ``data_dir``. The
logic is implemented as DataFrame transformations, so it can be applied to a ledger from any source.
A ``.sql`` file of the same name specifies the entry point's expected output, which the tests verify.
"""
