"""Readers that turn the raw fleet tables into typed, run-keyed DataFrames."""
