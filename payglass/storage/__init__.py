"""Output folders with atomic commits."""
