"""Column expressions for domain codes, dates and text."""
