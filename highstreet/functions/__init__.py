"""Column expressions for parsing raw values. None of them raises on malformed input."""
