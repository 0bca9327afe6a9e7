"""Column expressions: result parsing, dates, ages and classification rules."""
