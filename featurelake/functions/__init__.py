"""Column expressions: text parsing, validation rules and array helpers."""
