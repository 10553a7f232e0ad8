"""Data quality checks. Files enforce no constraints, so each rule is a query for its violations."""
