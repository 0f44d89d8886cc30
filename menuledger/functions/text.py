"""SQL expressions for cleaning names and other free text."""

from __future__ import annotations

from collections.abc import Iterable

from menuledger.functions.sql import literal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_LITERAL = (
    "'" + "".join(f"\\u{ord(character):04X}" for character in WHITE_SPACE) + "'"
)


def byte_in_range(
    text: str, position: int, min_char: str, max_char: str | None = None
) -> str:
    """Check whether a byte is in an inclusive ASCII range, or equals ``min_char`` if ``max_char`` is omitted.

    Positions are 1-based; negative positions count from the end. Indexing by byte avoids the string scan that
    indexing by character requires.
    """
    byte = f"substr(CAST({text} AS binary), {position}, 1)"
    if max_char is None:
        return f"{byte} = X'{ord(min_char):02X}'"
    return f"{byte} >= X'{ord(min_char):02X}' AND {byte} <= X'{ord(max_char):02X}'"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {_WHITE_SPACE_LITERAL})"


def clean_name(column: str) -> str:
    """Normalise a dish name for matching: trim whitespace and replace null with an empty string.

    Nearly all names start and end with a visible ASCII character and skip the much more expensive Unicode trim.
    """
    is_clean = f"{byte_in_range(column, 1, '!', '~')} AND {byte_in_range(column, -1, '!', '~')}"
    return f"coalesce(IF({is_clean}, {column}, {strip(column)}), '')"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return f"coalesce({strip(text)}, '') = ''"


def contains_any(text: str, words: Iterable[str]) -> str:
    """Check whether the text contains any of the words, ignoring case."""
    conditions = [f"contains(lower({text}), {literal(word.lower())})" for word in words]
    return f"({' OR '.join(conditions) or 'FALSE'})"


def collapse_line_breaks(text: str) -> str:
    """Replace each run of line breaks with a single space."""
    return rf"regexp_replace({text}, r'\v+', ' ')"
