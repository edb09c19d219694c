"""Column expressions: exact amounts, UTC time, keys, JSON, text, URLs and distances."""
