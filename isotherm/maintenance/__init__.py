"""Batch jobs that rewrite, repair or extend the stored readings."""
