"""Structured Streaming jobs: recurring page loads and live current-state tables."""
