"""SQL expressions for numeric parsing and for arithmetic that preserves exact ties.

Money is always decimal, so totals do not depend on how rows are partitioned. Ratios are doubles derived
from a decimal quotient, so two dishes with the same margin always compare equal.
"""

from __future__ import annotations

from menuledger.functions.sql import literal
from menuledger.functions.text import strip

# A full-precision price, cost or quantity: magnitude below one billion, with 28 decimal places.
EXACT_AMOUNT = "decimal(37,28)"
# The same range with eight decimal places, leaving headroom for products and sums.
AMOUNT = "decimal(17,8)"
# A product or sum of amounts, with headroom for multiplying by a rate.
MONEY = "decimal(32,10)"

# Characters to remove from exported amounts: currency symbols, thousands separators, spaces and currency codes.
CURRENCY_MARKS = "£$€¥, USD GBP EUR"

_DIGITS = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_SHORT_NUMBER = r"r'\A[+-]?\d{1,9}+(?:\.\d{0,8}+)?\z'"
_ANY_NUMBER = (
    rf"r'\A\p{{IsWhite_Space}}*+{_DIGITS}(?:[eE][+-]?\d++)?\p{{IsWhite_Space}}*+\z'"
)
_FULL_SCALE_FORMAT = f"'S{'0' * 9}.{'0' * 28}'"


def parse_exact(text: str) -> str:
    """Parse a decimal string as an :data:`EXACT_AMOUNT`, or null if it is invalid, 'nan', 'inf' or a billion or more.

    The magnitude is first bucketed as a double into underflow, in range or overflow, because a direct decimal cast
    would expand a value such as '1e-999999999'.
    """
    bucket = f"CAST(width_bucket(abs(try_cast({strip(text)} AS double)), 1e-29, 2e9, 1) AS int)"
    castable = f"IF({text} RLIKE {_ANY_NUMBER}, elt({bucket} + 1, '0', {strip(text)}, NULL), NULL)"
    return f"try_cast({castable} AS {EXACT_AMOUNT})"


def narrow_amount(exact_amount: str) -> str:
    """Narrow an exact amount to an :data:`AMOUNT`, preserving how it rounds and compares with lower-scale numbers.

    Truncates to eight decimal places. If any dropped digit is non-zero and the eighth is 0, the eighth is set to 1
    as a sticky digit, so a value close to a rounding tie, an integer or zero never becomes equal to it.
    """
    sticky = rf"regexp_replace(to_char({exact_amount}, {_FULL_SCALE_FORMAT}), r'(?<=\.\d{{7}})0(?=\d*[1-9])', '1')"
    return f"CAST(left({sticky}, {len('+123456789.12345678')}) AS {AMOUNT})"


def format_plain_decimal(exact_amount: str) -> str:
    """Format an exact amount without padding zeros or an exponent, such as '7.5', '0.000000001' or '-12'."""
    return rf"regexp_replace(to_char({exact_amount}, {_FULL_SCALE_FORMAT}), r'^(?:\+|(-))0*(?=\d)|\.?0*$', '$1')"


def parse_amount(text: str) -> str:
    """Parse a decimal string as an :data:`AMOUNT` (see :func:`narrow_amount`), or null if it is invalid.

    Nearly all values are short enough for the fast path, a plain cast.
    """
    return f"IF({text} RLIKE {_SHORT_NUMBER}, try_cast({text} AS {AMOUNT}), {narrow_amount(parse_exact(text))})"


def parse_money(text: str) -> str:
    """Remove currency formatting and apply :func:`parse_exact`. Accepts '£1,250.00' and 'EUR 4.20'."""
    return parse_exact(f"translate({text}, {literal(CURRENCY_MARKS)}, '')")


def parse_count(text: str, data_type: str = "double") -> str:
    """Parse a till quantity field, with a fast path for the common single-digit case.

    Casting to ``bigint`` truncates toward zero.
    """
    is_digit = f"octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'"
    return f"IF({is_digit}, CAST(CAST({text} AS int) AS {data_type}), CAST({parse_amount(text)} AS {data_type}))"


def cast_money(expression: str) -> str:
    """Cast to :data:`MONEY` to stop Spark from widening the decimal type with each operation."""
    return f"CAST({expression} AS {MONEY})"


def total(expression: str) -> str:
    """Build an aggregate for the exact sum of a money expression, or 0 if there are no non-null values."""
    return cast_money(f"coalesce(sum({expression}), 0)")


def ratio(numerator: str, denominator: str) -> str:
    """Divide two decimals and return a double, or 0 if the denominator is not positive.

    Spark keeps only six decimal places when dividing high-precision decimals. Scaling by 10^12 first keeps eighteen,
    so equal fractions give the same double. Values that would overflow fall back to double division.
    """
    scaled = f"try_divide(try_multiply({numerator}, 1000000000000BD), {denominator})"
    quotient = f"coalesce(CAST({scaled} AS double) / 1e12, try_divide(CAST({numerator} AS double), {denominator}))"
    return f"IF({denominator} > 0, {quotient}, 0D)"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide two counts and return a double, or 0 if the denominator is not positive."""
    return f"IF({denominator} > 0, try_divide({numerator}, {denominator}), 0D)"


def margin_gap(margin: str, benchmark: str) -> str:
    """Subtract two ratios and round off floating-point error, so that a gap of exactly 0.03 equals 0.03."""
    return f"round({margin} - {benchmark}, 12)"


def format_amount(expression: str, decimal_places: int = 2) -> str:
    """Format a number for display, such as '1,250.00'."""
    return f"format_number(CAST({expression} AS double), {decimal_places})"


def format_percent(fraction: str) -> str:
    """Format a fraction as a percentage, such as '62.5%'."""
    return f"concat({format_amount(f'100 * ({fraction})', 1)}, '%')"
