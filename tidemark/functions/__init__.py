"""Column expressions shared by the operators: time, text and parsing."""
