"""Column expressions: text typing and exact money measures."""
