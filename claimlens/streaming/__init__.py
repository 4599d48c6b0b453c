"""Structured Streaming jobs: running totals, restartable landing,
watermarked hourly counts and incremental refresh of the patient model."""
