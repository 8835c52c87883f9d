"""Readers for the inputs of the jobs, as batch or streaming DataFrames."""
