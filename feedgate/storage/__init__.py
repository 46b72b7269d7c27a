"""Storage layer: named tables, system tables and shared scratch space."""
