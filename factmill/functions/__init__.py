"""Column-level helpers: recipe expressions, orderings, time arithmetic and type normalisation."""
