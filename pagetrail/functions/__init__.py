"""Column expressions. None of them triggers a shuffle."""
