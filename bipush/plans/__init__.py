"""Dry-run validation of queued writes against a catalog snapshot."""
