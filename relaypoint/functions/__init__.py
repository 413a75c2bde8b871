"""Column functions: JSON decode and encode, casts, text helpers."""
