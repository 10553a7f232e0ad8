"""Budgeting, cost allocation and what-if adjustments."""
