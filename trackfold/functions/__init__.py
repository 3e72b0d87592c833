"""Column expressions shared by the jobs: angles, geometry, numeric guards, statistics."""
