"""Reusable DataFrame operators. Each takes DataFrames and column names and
returns a DataFrame (or a fitted model); none collects data to the driver
beyond scalars."""
