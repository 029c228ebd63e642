"""Structured Streaming jobs that incrementally update stored tables.

Bars can arrive weeks late and trades days late, and none may be dropped, so these jobs set no watermark. Their
results are independent of arrival order and micro-batch boundaries.
"""
