"""Structured Streaming versions of the jobs, for unbounded input feeds."""
