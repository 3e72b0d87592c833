"""Composed plans: the fleet's derived tables wired together, and the runnable jobs."""
