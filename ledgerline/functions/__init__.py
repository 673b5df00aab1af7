"""Column expressions for cleaning raw values and reading raw feed records."""
