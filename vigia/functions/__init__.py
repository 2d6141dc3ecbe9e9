"""Column expressions: text, ids, dates and labels (all built-in Spark functions)."""
