"""Column expressions: payload parsing, scope filters and time arithmetic."""
