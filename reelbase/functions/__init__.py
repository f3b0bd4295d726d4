"""Column expressions for titles, comma-separated lists and exact rounding."""
