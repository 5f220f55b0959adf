"""Column expressions: numbers, dates, JSON values, plausibility rules and growth bands."""
