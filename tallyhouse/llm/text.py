"""SQL text expressions shared by several operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def lower_ascii(text: str) -> str:
    """Build a SQL expression that lowercases only A-Z. `lower` is much faster, but only equivalent for pure ASCII."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(length({text}) = octet_length({text}) AND is_valid_utf8({text}), lower({text}), {translated})"
