"""Data quality tests, audits and reconciliation reports."""
