"""Structured Streaming jobs that incrementally update stored tables.

News and corrections can arrive months late and must not be dropped, so these jobs set no watermark.
Every write is an idempotent upsert, so replaying a micro-batch after a restart is safe.
"""
