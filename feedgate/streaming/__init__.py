"""Streaming versions of the batch jobs, with the same contracts and the same results."""
