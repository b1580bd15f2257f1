"""Stored tables, landed feeds, settings and the snapshot store."""
