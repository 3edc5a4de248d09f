"""Structured Streaming jobs that incrementally update stored tables.

Revisions arrive many weeks late and none may be dropped, which rules out watermarks. State is
therefore kept in partitioned tables rather than in executor memory, and each micro-batch reads
and writes only the affected partitions. Updates are idempotent, so at-least-once replay after
a restart produces exactly-once results.
"""
