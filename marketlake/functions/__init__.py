"""Column expressions shared by the operators: times, JSON fields and folds."""
