"""Column expressions shared by the operators: lanes, clocks, projection, draws."""
