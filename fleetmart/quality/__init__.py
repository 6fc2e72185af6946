"""Data quality checks and column profiles over raw rows, with duplicates included in all counts."""
