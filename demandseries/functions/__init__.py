"""Column expressions and models used by the operators."""
