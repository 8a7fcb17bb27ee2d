"""Readers and writers: stored tables, topic records and stream sources."""
