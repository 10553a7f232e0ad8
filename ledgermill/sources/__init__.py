"""Readers and writers for input tables, CSV extracts, published tables and scratch space."""
