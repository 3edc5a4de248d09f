"""Column expressions for text, numbers, months, regions and indicators."""
