"""Column expressions for time, geometry and JSON, all independent of session settings."""
