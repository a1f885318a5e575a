"""Structured Streaming jobs that incrementally update stored tables.

Results are independent of batch boundaries, read order, duplicate rows and restarts. Jobs append each micro-batch
to versioned tables idempotently, so replays are safe, and read back only the affected partitions. Jobs that use
Spark's state store recover data that arrives behind the watermark from a log.
"""
