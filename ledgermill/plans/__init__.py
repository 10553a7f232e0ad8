"""Batch jobs. Each publishes all of its tables atomically and is safe to rerun."""
