"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame from any source and an output directory, and returns the
running query. Checkpoints are stored in that directory, so a restart resumes without data loss or duplicates.
No job sets a watermark, because late-arriving rows must never be dropped.
"""
