"""Structured Streaming forms of the jobs: checkpointed ingest, windowed
aggregation with watermarks, and keyed state across restarts."""
