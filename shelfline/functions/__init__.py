"""Column expressions for parsing raw strings and applying business rules."""
