"""Readers and writers: files, catalog tables, message topics and snapshots."""
