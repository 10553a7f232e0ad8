"""Estimate planning inputs and posting patterns from actuals."""
