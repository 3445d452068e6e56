"""Column expressions shared by the operators: JSON kinds, coercion, time."""
