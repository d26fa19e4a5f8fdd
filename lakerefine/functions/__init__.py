"""Column-level functions: text folding, number parsing, day formats, JSON."""
