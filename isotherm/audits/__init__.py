"""Health and data quality reports for the feeds, the topic and the table."""
