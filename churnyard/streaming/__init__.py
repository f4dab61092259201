"""Incremental ingestion of landing folders and incremental upkeep of the gold features."""
