"""Scalar expression helpers. Most take and return Spark SQL strings, so they compose into larger expressions."""
