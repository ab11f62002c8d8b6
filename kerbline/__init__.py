"""Parking-ticket analytics on Apache Spark: ingestion, cleaning, enrichment, reporting, streaming and ML."""

__version__ = "0.1.0"
