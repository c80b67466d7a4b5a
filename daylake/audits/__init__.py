"""Read-only audits of the landing folder, the ledger and the loaded rows."""
