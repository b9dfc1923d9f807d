"""Column expressions for numbers, text, time and compressed payloads."""
