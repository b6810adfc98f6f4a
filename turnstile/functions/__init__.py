"""Column expressions: calendar, number parsing, units, statistics."""
