"""Column expressions shared by the operators: validity rules, labels, text and time."""
