"""Column expressions: numbers, units, text and tail probabilities."""
