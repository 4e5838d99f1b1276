"""Data sources and sinks: landed responses, topics, tables and temporary storage."""
