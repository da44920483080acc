"""Training, segment and route analytics over the stored tables."""
