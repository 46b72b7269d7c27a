"""Predefined jobs and reports over a snapshot of an ingestion system.

Each public function takes a SparkSession and a snapshot directory (see `snapshot`) and returns a
DataFrame. Jobs write to a new store under `spark.checkpoint.dir`, so the snapshot is never
modified. The `*_sql` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
