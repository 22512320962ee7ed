"""The general ledger, financial statements, receivables and payables."""
