"""Models fitted to the stored temperatures."""
