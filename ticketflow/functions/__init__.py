"""Column expressions: ids, texts and references, working-day ages."""
