"""Store integrity constraints, declared once and used to audit, list and repair violations."""
