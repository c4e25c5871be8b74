"""Column expressions for parsing raw values and pseudonymizing identifiers."""
