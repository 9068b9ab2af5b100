"""Reusable DataFrame operators: top-k and arg-max with ties, skew-safe sessions, graph algorithms."""
