"""Column expressions for strict JSON parsing, UTC time handling and message encoding."""
