"""Column expressions for rounding, returns, date arithmetic and data quality rules."""
