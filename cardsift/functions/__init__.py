"""Column expressions: type conversions, validation rules, features and exact arithmetic."""
