"""Sinks: partitioned ledger storage and JSON export."""
