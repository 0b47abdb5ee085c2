"""Batch jobs that take DataFrames and output paths and write their results to storage."""
