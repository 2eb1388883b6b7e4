"""Column expressions: dates, CSV lines, text and output formats."""
