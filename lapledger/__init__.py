"""Incremental loading of fitness activities from a rate-limited web API, and analytics over them."""

__version__ = "0.1.0"
