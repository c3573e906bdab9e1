"""Reusable, dataset-agnostic operators that take and return DataFrames."""
