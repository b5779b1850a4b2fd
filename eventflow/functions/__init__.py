"""Column expressions shared by the operators (tokens, parsing, time)."""
