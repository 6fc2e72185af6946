"""Distributed estimators. Row-level data stays on the executors; only model-sized aggregates reach the driver."""
