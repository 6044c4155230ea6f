"""Structured Streaming implementations of the lakehouse jobs.

Late data is never dropped, and results do not depend on micro-batch boundaries. Each job returns
a running query that resumes from its checkpoint without losing or duplicating rows.
"""
