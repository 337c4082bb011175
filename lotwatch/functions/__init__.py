"""Column expressions and the small per-row helpers that run inside tasks."""
