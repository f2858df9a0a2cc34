"""Column expressions: parsing, metrics, calendar, change rules and labels."""
