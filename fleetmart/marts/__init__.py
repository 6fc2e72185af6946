"""The trip fact table, its measures, and the five data marts."""
