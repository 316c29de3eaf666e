"""SQL expressions for decoding ABI *words*, the 64-digit hex fields that encode event log inputs."""

from __future__ import annotations

from tallyhouse.functions.amounts import (
    AMOUNT_TYPE,
    MAX_AMOUNT_DIGITS,
    ZERO_AMOUNT,
    PART_BASE,
    parts_to_text,
)

WORD_HEX_DIGITS = 64
ADDRESS_DIGITS = 40

# The sender of mints and the recipient of burns.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


def is_zero_address(address: str) -> str:
    """Check whether `address` is the zero address."""
    return f"({address} = '{ZERO_ADDRESS}')"


def is_address(text: str) -> str:
    """Check whether `text` is 0x followed by 40 lowercase hex digits."""
    return rf"{text} RLIKE r'^0x[0-9a-f]{{{ADDRESS_DIGITS}}}\z'"


def is_hex(text: str) -> str:
    """Check whether `text` is a 0x-prefixed hex string. Uses `unhex`, which is much faster than a regex."""
    return f"(startswith({text}, '0x') AND unhex(substr({text}, 3)) IS NOT NULL)"


def topic_word(slot: int | str) -> str:
    """Extract the word for a log's indexed input at zero-based position `slot`."""
    return f"substr(get(topics, {slot} + 1), 3)"


def data_word(slot: int | str) -> str:
    """Extract the word for a log's non-indexed input at zero-based position `slot`."""
    return f"substr(data, 3 + {WORD_HEX_DIGITS} * {slot}, {WORD_HEX_DIGITS})"


def word_to_address(word: str) -> str:
    """Decode an address from the last 40 hex digits of a word."""
    return f"concat('0x', substr({word}, {WORD_HEX_DIGITS - ADDRESS_DIGITS + 1}))"


def word_to_amount(word: str) -> str:
    """Decode a word as DECIMAL(38,0), or null if the value exceeds 29 digits."""
    amount = f"try_cast({_last_120_bits(word)} AS DECIMAL({MAX_AMOUNT_DIGITS},0))"
    return f"IF({_fits_hex_digits(word, 30)}, CAST({amount} AS {AMOUNT_TYPE}), NULL)"


def word_to_text(word: str) -> str:
    """Decode a word as an exact decimal string. Only values above 120 bits, which are rare, take the slow path."""
    return f"IF({_fits_hex_digits(word, 30)}, CAST({_last_120_bits(word)} AS STRING), {_long_word_to_text(word)})"


def word_to_bytes(word: str) -> str:
    """Extract the dynamic bytes at offset `word` in a log's data, as hex.

    Yields null if the length prefix or payload is out of bounds.
    """
    offset = _word_to_size(word)
    length = _word_to_size(_slice_data_bytes(offset, WORD_HEX_DIGITS // 2))
    return f"concat('0x', {_slice_data_bytes(f'{offset} + {WORD_HEX_DIGITS // 2}', length)})"


def _word_to_size(word: str) -> str:
    return f"IF({_fits_hex_digits(word, 8)}, try_cast({_hex_slice_to_decimal(word, WORD_HEX_DIGITS - 7, 8)} AS BIGINT), NULL)"


def _slice_data_bytes(offset: str, size: int | str) -> str:
    hex_digits = f"substr(data, try_cast(3 + 2 * ({offset}) AS INT), try_cast(2 * {size} AS INT))"
    return f"IF(2 + 2 * ({offset} + {size}) <= length(data), {hex_digits}, NULL)"


def _fits_hex_digits(word: str, num_digits: int) -> str:
    return f"startswith({word}, '{'0' * (WORD_HEX_DIGITS - num_digits)}')"


def _hex_slice_to_decimal(word: str, start: int | str, num_digits: int) -> str:
    return f"conv(substr({word}, {start}, {num_digits}), 16, 10)"


def _last_120_bits(word: str) -> str:
    high, low = (
        f"try_cast({_hex_slice_to_decimal(word, start, 15)} AS BIGINT)"
        for start in (WORD_HEX_DIGITS - 29, WORD_HEX_DIGITS - 14)
    )
    return f"({high} * {16**15}BD + {low})"


def _long_word_to_text(word: str) -> str:
    """Convert a word to a decimal string using Horner's rule on chunks of eight hex digits.

    Carries between parts are deferred by one iteration.
    """
    chunk_base = f"{16**8}BD"
    chunk = f"try_cast({_hex_slice_to_decimal(word, 'start', 8)} AS BIGINT)"
    return f"""aggregate(
        sequence(1, {WORD_HEX_DIGITS}, 8),
        named_struct('high', {ZERO_AMOUNT}, 'middle', {ZERO_AMOUNT}, 'low', {ZERO_AMOUNT}),
        (n, start) -> named_struct(
            'high', (n.high + n.middle DIV {PART_BASE}) * {chunk_base},
            'middle', (n.middle % {PART_BASE} + n.low DIV {PART_BASE}) * {chunk_base},
            'low', n.low % {PART_BASE} * {chunk_base} + {chunk}),
        n -> {parts_to_text("n.high", "n.middle", "n.low")})"""
