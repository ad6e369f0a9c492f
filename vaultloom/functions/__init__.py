"""Column expressions for parsing raw text, hashing keys and filtering by calendar year."""
