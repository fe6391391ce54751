"""Structured Streaming jobs that incrementally update tables as files arrive.

Records can arrive days late and must all be processed, so no job uses a watermark to drop late
data. Unbounded state is therefore kept in stored tables rather than in executor state stores.
"""
