"""Column expressions for slugs, decimal-comma numbers, hash keys, null checks and timestamps."""
