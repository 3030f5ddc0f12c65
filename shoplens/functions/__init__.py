"""Column expressions shared by the operators: rounding, time parts, text."""
