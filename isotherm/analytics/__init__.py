"""Exact and approximate temporal and spatial statistics over the stored temperatures."""
