"""Column expressions: parsing a stored event body and deriving the typed event columns from it."""
