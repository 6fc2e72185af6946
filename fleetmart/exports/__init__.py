"""Validate and parse bundles of subcontractor CSV files, stored as one row per line.

Each export is validated independently, so an invalid export never fails the job or affects another export's result.
"""
