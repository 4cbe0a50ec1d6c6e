"""Streaming jobs: billing and carbon exports read as file streams, kept as exact partial sums."""
