"""Column expressions shared by the operators: rounding, stock metrics, risk and labels."""
