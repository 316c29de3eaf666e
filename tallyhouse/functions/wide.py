"""Extended-precision ("wide") numbers for exact, reproducible summation of doubles.

Rewards are differences of running sums whose terms span dozens of orders of magnitude. One second
of near-zero exchange liquidity can outweigh all later years, whose terms would be lost to rounding
in a plain double. A wide number splits each term at fixed bit positions into an array of *limbs*.
Limbs at the same position sum exactly for at least 2^26 terms, in any order. Sums are therefore
independent of partitioning, and the difference of two running sums depends only on the terms between
them. Based on the pre-rounding technique of Demmel and Nguyen, "Parallel Reproducible Summation" (2015).
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

LIMBS = 8
LIMB_BITS = 28


def _array_expr(limbs: Iterable[str]) -> str:
    return f"array({', '.join(limbs)})"


ZERO = _array_expr(["0D"] * LIMBS)


def split(value: str, lowest_bit: int) -> str:
    """Convert a double to a wide number, rounded to a multiple of 2^lowest_bit. The highest limb is unbounded."""
    return _array_expr(_split_into_limbs(value, lowest_bit))


def exact_sum(column: str, lowest_bit: int) -> str:
    """Sum a column of doubles, returning a double that is independent of summation order."""
    return (
        "("
        + " + ".join(f"sum({limb})" for limb in _split_into_limbs(column, lowest_bit))
        + ")"
    )


def _split_into_limbs(value: str, lowest_bit: int) -> list[str]:
    scales = [2.0 ** (lowest_bit + LIMB_BITS * limb) for limb in range(LIMBS)]
    rounded = [f"rint({value} / {scale!r}D) * {scale!r}D" for scale in scales]
    return [*(f"{fine} - {coarse}" for fine, coarse in pairwise(rounded)), rounded[-1]]


def total(column: str, over_clause: str = "") -> str:
    """Sum a column of wide numbers as an aggregate, or as a window function if `over_clause` is given."""
    return _array_expr(
        f"coalesce(sum({column}[{limb}]) {over_clause}, 0D)" for limb in range(LIMBS)
    )


def subtract(left: str, right: str) -> str:
    """Subtract two wide numbers, returning a wide number."""
    return _array_expr(f"{left}[{limb}] - {right}[{limb}]" for limb in range(LIMBS))


def to_double(value: str) -> str:
    """Convert a wide number to a double."""
    return "(" + " + ".join(f"{value}[{limb}]" for limb in range(LIMBS)) + ")"


def subtract_to_double(left: str, right: str) -> str:
    """Subtract two wide numbers, returning a double. A null `right` is treated as zero."""
    return (
        "("
        + " + ".join(
            f"({left}[{limb}] - coalesce({right}[{limb}], 0D))" for limb in range(LIMBS)
        )
        + ")"
    )
