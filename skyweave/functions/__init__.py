"""Column expressions: sky geometry, photometry, identifiers and survey time."""
