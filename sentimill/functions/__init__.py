"""Column expressions: text cleaning, tokens, vector helpers."""
