"""Data sources and sinks: the API, its landed responses and the stored tables."""
