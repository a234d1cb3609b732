"""Airspace traffic analytics on Apache Spark, from raw position feeds to region metrics."""
