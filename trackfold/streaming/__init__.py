"""Incremental maintenance of run-level tables as run logs keep arriving."""
