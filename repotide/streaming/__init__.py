"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Fetches can arrive days late and must still be processed, so no stream uses a watermark that would drop them. The rising
leaderboard needs only each repository's latest row, which is kept in Spark's state store. The other streams also need
the rows that a late record replaces or falls between. They keep their state in a stored table, and each micro-batch
recomputes only the affected keys and time ranges.

An interrupted micro-batch is replayed. Every handler is idempotent: applying a batch twice, or retrying it after a
partial write, gives the same result as applying it once.
"""
