"""End-to-end jobs that read their inputs, commit their outputs atomically, and return a summary table.

If no output directory is given, a job writes to a scratch directory that lasts for the lifetime of the application.
"""
