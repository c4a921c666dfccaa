"""Data quality checks for the feed, landed files and loaded ticks."""
