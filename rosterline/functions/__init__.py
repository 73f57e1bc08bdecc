"""Column expressions for JSON, dates and text."""
