"""Column expressions: exact percentages and means, wall-clock day arithmetic."""
