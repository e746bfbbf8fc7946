"""Column expressions for text, link markup, timestamps and similarity."""
