"""Column expressions: JSON decoding, UTC time arithmetic, ages and search tokens."""
