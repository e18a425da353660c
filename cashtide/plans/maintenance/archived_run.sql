-- The weekly totals of one run, on the ledger as it stood on its cutoff.
WITH merged AS {{ledger_upsert}}
SELECT DATE '{{cutoff}}' AS cutoff, source, week, row_count, amount FROM {{weekly_by_source invoice_ledger=merged}}
