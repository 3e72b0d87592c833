"""Preparing training text for language models: duplicates, quality, leaks, mixing, packing, archives."""
