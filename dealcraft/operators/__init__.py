"""Reusable DataFrame operators: cleaning, recoding, joins, rollups, windows, splits,
metrics and data-quality checks. Each takes and returns DataFrames."""
