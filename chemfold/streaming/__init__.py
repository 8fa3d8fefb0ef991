"""Incremental versions of structure ingestion, labelling and deposit counts."""
