"""Column expressions: label decoding, NaN-aware sums and safe shares."""
