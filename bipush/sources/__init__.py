"""Spark sources and sinks: stored tables, text files, typed records and the custom data source."""
