"""Clean raw shipments (Bronze) into validated ones (Silver), retaining bad rows for auditing."""
