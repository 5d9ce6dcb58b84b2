"""Column expressions shared by the operators: money, parsing and ranking."""
