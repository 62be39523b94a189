"""``DataFrame -> DataFrame`` operators: history, trends, live feeds, ingest, models."""
