"""Structured Streaming jobs that incrementally update stored tables.

Late data is always included, so no job sets a watermark. Results are independent of micro-batch
boundaries, arrival order and restarts.
"""
