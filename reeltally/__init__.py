"""Daily movie revenue on Spark: ingestion, budgeted enrichment, marts and reports."""

__version__ = "0.1.0"
