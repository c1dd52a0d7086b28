"""Data quality checks on the input feeds and reconciliation of records excluded from the mart."""
