"""Data profiling for writing or reviewing a feed's contract."""
