"""Structured Streaming forms of ingestion, publishing and reporting.

Results are kept exactly once without watermarks (records may arrive at any
time): each micro-batch's changed rows are written to a folder partitioned
by batch id, overwriting only that batch's partition, so a replayed batch
replaces itself. Readers take the latest row per key.
"""
