"""Reusable DataFrame operators: gates, merges, latest-wins resolution, sketches."""
