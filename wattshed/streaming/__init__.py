"""Structured Streaming jobs that update tables incrementally.

Each ``start_*`` function starts a job on any streaming DataFrame of feed records. Late rows are never
dropped, results don't depend on batch boundaries or order, and replaying a batch after a failure is
idempotent. Each ``stream_*`` query replays a stored feed through one of these jobs.
"""
