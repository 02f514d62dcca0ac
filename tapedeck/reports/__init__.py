"""Read-only reports on the loan feed's files, loads, records, portfolio and runs."""
