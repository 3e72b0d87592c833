"""Table-level jobs: each takes and returns Spark DataFrames keyed by run."""
