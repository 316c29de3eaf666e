"""Line-level features for the quality model. They are structural, not lexical, so they generalize across languages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

# Lowercase, uppercase, digits, whitespace and common punctuation.
_ASCII_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    whitespace,
    ".,;:'\"()-",
)
_SYMBOL = len(_ASCII_CHAR_CLASSES)
_NON_ASCII = len(_ASCII_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    (
        next(
            (
                char_class
                for char_class, chars in enumerate(_ASCII_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            _SYMBOL,
        )
        if byte < 128
        else _NON_ASCII
    )
    for byte in range(256)
)
_CHAR_CLASSES = range(_NON_ASCII + 1)

NUM_FEATURES = 2 * len(_CHAR_CLASSES) + 11


def extract_line_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line feature matrix, the line lengths, and the line offsets of each text.

    Lengths include the line break, so the single empty line of an empty text has a non-zero weight.
    """
    offsets = lengths_to_offsets([text.count(b"\n") + 1 for text in texts])
    rows = (
        line_stats
        for text in texts
        for line_stats in _iter_line_stats(text.split(b"\n"))
    )
    stats = np.fromiter(
        rows, np.dtype((np.float32, len(_CHAR_CLASSES) + 6)), offsets[-1]
    )
    class_counts, (num_words, num_distinct, occurrences, *flags) = (
        stats[:, : len(_CHAR_CLASSES)],
        stats[:, len(_CHAR_CLASSES) :].T,
    )
    lengths = class_counts.sum(axis=1) + 1
    class_ratios = class_counts / lengths[:, None]
    repetition_ratio = 1 - (num_distinct + 1) / (num_words + 1)
    columns = (
        class_ratios,
        np.sqrt(class_ratios),
        np.log(lengths),
        np.log1p(num_words),
        np.log(lengths / (num_words + 1)),
        num_words == 0,
        repetition_ratio,
        repetition_ratio**4,
        np.log(occurrences),
        occurrences > 1,
        *flags,
    )
    return np.column_stack(columns), lengths, offsets


def _iter_line_stats(lines: list[bytes]) -> Iterator[tuple]:
    occurrences, prev_line = Counter(lines), None
    for line in lines:
        words = line.split()
        yield (
            *map(line.translate(_BYTE_TO_CHAR_CLASS).count, _CHAR_CLASSES),
            len(words),
            len(set(words)),
            occurrences[line] if words else 1,
            line == prev_line,
            line[:1].isupper(),
            line.rstrip().endswith((b".", b"!", b"?")),
        )
        prev_line = line
