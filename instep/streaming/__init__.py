"""Structured Streaming jobs. Each stores its checkpoint and tables in its own state directory.

Late data is never dropped, and results are independent of micro-batch boundaries and restarts.
"""
