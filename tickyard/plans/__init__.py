"""Batch jobs that load ticks from the feed into the table and the warehouse, and run table maintenance."""
