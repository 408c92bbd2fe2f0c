"""Batch transformations from DataFrames to DataFrames. They do no I/O."""
