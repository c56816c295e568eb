"""Column expressions for dates, money, JSON fields and text."""
