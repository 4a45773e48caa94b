"""Typed readers for the ledger and queue tables, and versioned table storage."""
