"""Descriptive analysis: summaries, dashboards, rankings and diagnostics over trips and vehicle months."""
