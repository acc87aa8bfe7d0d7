"""Structured Streaming jobs that keep stored tables up to date.

Every `start_` function returns a running query. With `every=None` it processes the available data
and stops; with a trigger interval such as `"1 minute"` it keeps running. Each job has a checkpoint
in the lake and handles replayed micro-batches idempotently, so it is safe to restart at any
point.
"""
