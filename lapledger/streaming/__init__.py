"""Structured Streaming jobs that process responses as they land.

Responses can arrive weeks late and must still be processed, so no job uses a watermark. Spark may
retry a micro-batch after a failure, so every sink is idempotent.
"""
