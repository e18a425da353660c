"""Customer payment behaviour profiles derived from the ledger."""
