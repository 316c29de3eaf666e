"""Find all occurrences of many short patterns in a text using a suffix array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.arrays import run_start_mask, lengths_to_segment_ids, concat_ranges

# Delimits concatenated texts. This byte never occurs in UTF-8, so no match can span it, and it sorts last.
SEPARATOR = 0xFF


class Patterns:
    """Byte patterns to search for, stored as lower and upper bounds on the suffixes that start with each."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        self.depth = max([8, *map(len, patterns)])
        self.lowest = np.array(patterns, f"S{self.depth}")
        self.highest = np.array(
            [pattern.ljust(self.depth, bytes([SEPARATOR])) for pattern in patterns],
            f"S{self.depth}",
        )

    def find_in(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match. A pattern's matches form one suffix array range."""
        padded = np.append(text, np.full(self.depth, SEPARATOR, np.uint8))
        suffix_array = build_suffix_array(padded, len(text), self.depth)
        suffixes = np.ndarray(len(text), self.lowest.dtype, padded, strides=1)[
            suffix_array
        ]
        starts = np.searchsorted(suffixes, self.lowest, "left")
        counts = np.searchsorted(suffixes, self.highest, "right") - starts
        return suffix_array[concat_ranges(starts, counts)], lengths_to_segment_ids(
            counts
        )


def build_suffix_array(padded: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Return the suffix positions of a separator-padded text, sorted by each suffix's first `depth` bytes.

    Suffixes are sorted by their first eight bytes, then refined by prefix doubling.
    """
    keys = np.ndarray(length, ">u8", padded, strides=1).astype(np.uint64)
    prefix_len = 8
    order = np.argsort(keys)
    while prefix_len < depth:
        ranks = np.full(length + prefix_len, length + 1)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
        keys = ranks[:length] * (length + 2) + ranks[prefix_len:]
        prefix_len = 2 * prefix_len
        # Most suffixes are already in order, and the stable sort is faster on nearly sorted input.
        order = order[np.argsort(keys[order], kind="stable")]
    return order
