"""Maintenance jobs for what an insert-only sync doesn't handle: updates, deletions, stale rows and duplicates."""
