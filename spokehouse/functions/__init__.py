"""Column expressions for dates, exact arithmetic and parsing raw text fields."""
