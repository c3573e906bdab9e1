"""Transformations for each dataset, written as functions from DataFrames to DataFrames.

These plans are shared by batch jobs, streaming jobs and table queries.
"""
