"""Batch jobs that load the lake tables."""
