"""Structured Streaming jobs for incident aggregation and row validation.

Results are independent of arrival order, batch boundaries and restarts. Each job checkpoints to its output
directory, which must therefore be on storage shared by all executors.
"""
