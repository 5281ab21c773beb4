"""Structured Streaming implementations of the jobs.

Polls and entries can be duplicated or arrive days late, and each must be counted exactly once.
The streams therefore never drop rows by watermark, and results do not depend on micro-batch boundaries.
Running aggregates keep their state in Spark's state store. The other streams persist state in the
tables they write and read back only the time range affected by each batch.
"""
