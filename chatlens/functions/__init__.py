"""Column expressions shared by the operators."""

from chatlens.functions import text

__all__ = ["text"]
