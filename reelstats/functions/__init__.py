"""Column expressions and helpers shared by operators and jobs."""
