"""Streaming writes to versioned tables with exactly-once semantics.

Each micro-batch is committed with its batch ID, so a batch replayed after a restart is detected and skipped.
There are no watermarks, so late data is never dropped.
"""
