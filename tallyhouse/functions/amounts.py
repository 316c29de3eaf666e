"""SQL expressions for token amounts: integers of up to 256 bits, encoded as decimal strings.

Amounts of up to 29 digits are stored as DECIMAL(38,0), which leaves nine digits of headroom for
sums. Larger amounts are split into three *parts* (high, middle and low) of 26 digits each.
"""

from __future__ import annotations

AMOUNT_TYPE = "DECIMAL(38,0)"
ZERO_AMOUNT = f"CAST(0 AS {AMOUNT_TYPE})"
UNITS_PER_COIN = 10**18
MAX_AMOUNT_DIGITS = 29
WORD_DIGITS = 78

PART_DIGITS = 26
PART_BASE = f"{10**PART_DIGITS}BD"


def is_amount(text: str) -> str:
    """Check whether `text` consists of 1 to 78 ASCII digits. Null input yields null."""
    return rf"{text} RLIKE r'^[0-9]{{1,{WORD_DIGITS}}}\z'"


def strip_leading_zeros(digits: str) -> str:
    """Strip leading zeros from a digit string: '007' becomes '7' and '000' becomes '0'."""
    return f"regexp_replace({digits}, '^0+(?=.)', '')"


def fits_amount(digits: str) -> str:
    """Check whether a digit string represents a value below 10^29."""
    return f"length(TRIM(LEADING '0' FROM {digits})) <= {MAX_AMOUNT_DIGITS}"


def to_amount(digits: str) -> str:
    """Cast a digit string to DECIMAL(38,0), or null if the value exceeds 29 digits."""
    return (
        f"CAST(try_cast({digits} AS DECIMAL({MAX_AMOUNT_DIGITS},0)) AS {AMOUNT_TYPE})"
    )


def drop_last_digits(digits: str, count: int) -> str:
    """Floor-divide a digit string by 10^count."""
    return f"concat('0', left({digits}, length({digits}) - {count}))"


def zero_pad(digits: str) -> str:
    """Left-pad a digit string with zeros so that lexicographic order matches numeric order."""
    return f"lpad({digits}, {WORD_DIGITS}, '0')"


def split_into_parts(digits: str) -> list[str]:
    """Split a digit string into high, middle and low parts. Each can be summed over 10^12 rows without overflow."""

    def extract_part(lower_digits: int) -> str:
        text = (
            f"right(left({digits}, length({digits}) - {lower_digits}), {PART_DIGITS})"
        )
        return (
            f"IF(length({digits}) > {lower_digits}, CAST({text} AS {AMOUNT_TYPE}), 0)"
        )

    return [extract_part(2 * PART_DIGITS), extract_part(PART_DIGITS), extract_part(0)]


def parts_are_zero(high: str, middle: str, low: str) -> str:
    """Check whether the combined value is zero. Parts may have any magnitude or sign."""
    return (
        "("
        + " AND ".join(
            f"{part} = 0" for part in reversed(_propagate_carries(high, middle, low))
        )
        + ")"
    )


def parts_are_negative(high: str, middle: str, low: str) -> str:
    """Check whether the combined value is negative. Parts may have any magnitude or sign."""
    return f"{_propagate_carries(high, middle, low)[0]} < 0"


def parts_to_text(high: str, middle: str, low: str) -> str:
    """Format parts of any magnitude or sign as a decimal string. The combined value must be non-negative."""
    high_part, *lower_parts = _propagate_carries(high, middle, low)
    lower_digits = ", ".join(
        f"lpad(CAST({part} AS STRING), {PART_DIGITS}, '0')" for part in lower_parts
    )
    return strip_leading_zeros(f"concat(CAST({high_part} AS STRING), {lower_digits})")


def _propagate_carries(high: str, middle: str, low: str) -> tuple[str, str, str]:
    """Normalize the middle and low parts to [0, PART_BASE) without changing the combined value."""

    def carry(part: str) -> str:
        return f"({part} - pmod({part}, {PART_BASE})) DIV {PART_BASE}"

    middle = f"({middle} + {carry(low)})"
    return (
        f"({high} + {carry(middle)})",
        f"pmod({middle}, {PART_BASE})",
        f"pmod({low}, {PART_BASE})",
    )


def ratio(numerator: str, denominator: str) -> str:
    """Divide two amounts as DECIMAL(38,9), rounding half up. Quotients of 10^29 or more yield null.

    Spark uses a scale of 9 for numerators of up to 29 digits, but only 6 for larger ones. For those,
    the quotient is computed in thousandths and then rescaled to preserve all nine decimal places.
    """
    direct_quotient = (
        f"try_cast({numerator} AS DECIMAL({MAX_AMOUNT_DIGITS},0)) / ({denominator})"
    )
    scaled_quotient = (
        f"try_divide({numerator}, CAST({denominator} AS DECIMAL(34,0)) * 0.001BD)"
    )
    return f"coalesce({direct_quotient}, CAST(concat(CAST({scaled_quotient} AS STRING), 'E-3') AS DECIMAL(38,9)))"
