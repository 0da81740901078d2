"""Reusable DataFrame operators."""

from tillroll.operators import components, keyed, lines, positions, relational

__all__ = ["components", "keyed", "lines", "positions", "relational"]
