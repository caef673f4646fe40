"""Column expressions: tokens, normalization, rounding and stop lists."""
