"""Readers and writers for the feed, archives, landed files, stored tables and the warehouse."""
