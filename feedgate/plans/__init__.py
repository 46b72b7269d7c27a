"""Jobs that modify a store: setup, ingestion, backfill, replay and merges."""
