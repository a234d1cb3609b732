"""Readers and writers: input tables, topics, keyed tables and GeoParquet."""
