"""Structured Streaming jobs: checkpointed ingest and running aggregates.

Each job drains what has landed (``availableNow``) and stops; started again
later, it picks up only new files.  Progress and aggregation state live in
the query checkpoint under the shared checkpoint folder.
"""
