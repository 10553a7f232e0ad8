"""General-purpose DataFrame operators, with accounting-specific operators in the subpackages."""
