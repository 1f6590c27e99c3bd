"""Column expressions: payload parsing, JSON helpers and time arithmetic."""
