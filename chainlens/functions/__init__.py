"""Column expressions: nested block extraction, UTC calendar helpers, exact rounding."""
