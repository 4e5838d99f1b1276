"""The main ingestion pipeline: feeds -> landed responses -> topic messages -> readings table."""
