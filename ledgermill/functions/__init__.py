"""Column expression helpers. Like Spark's built-in functions, they take columns or column names."""
