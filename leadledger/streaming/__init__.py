"""Structured Streaming jobs that incrementally update tables as files land.

Rows can arrive months late and must still be included, so no job uses a watermark. Results are independent of
micro-batch boundaries, arrival order and job restarts.
"""
