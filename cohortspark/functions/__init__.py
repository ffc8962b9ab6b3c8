"""Column expressions: integer parsing, rounding and normal-distribution functions."""
