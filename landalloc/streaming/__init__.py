"""Structured Streaming versions of the matrix, the shares and the split."""
