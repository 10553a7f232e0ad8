"""Measures: named metrics that can be evaluated for any grouping, time grain and filter."""
