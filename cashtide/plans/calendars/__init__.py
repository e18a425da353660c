"""Payment calendar tables and reports that compare the ledger against the calendar."""
