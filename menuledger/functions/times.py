"""SQL expressions for parsing till timestamps and deriving calendar periods.

All timestamps are wall-clock ``timestamp_ntz`` values. Nothing here depends on the session time zone, so
daylight-saving transitions never shift a sale's timestamp.
"""

from __future__ import annotations

from menuledger.functions.sql import case_when, first_matching_label, literals
from menuledger.functions.text import byte_in_range, strip

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Daypart -> end hour (exclusive).
DAYPART_ENDS = {
    "Overnight": 5,
    "Breakfast": 11,
    "Lunch": 15,
    "Afternoon": 17,
    "Dinner": 22,
    "Late Night": 24,
}

_DATE = r"(?:(?!0000)\d{4}-\d\d-\d\d|\d\d/\d\d/(?!0000)\d{4})"
_TIME_OF_DAY = r"(?:[ T]\d\d:\d\d(?::\d\d)?)?"
_TIMESTAMP_PATTERN = (
    rf"r'\A\p{{IsWhite_Space}}*+{_DATE}{_TIME_OF_DAY}\p{{IsWhite_Space}}*+\z'"
)

# regexp_replace arguments that convert a slash-separated date to ISO format. Each matches only if the month is <= 12.
_MONTH_FIRST = r"r'\A(0\d|1[0-2])/(\d\d)/(\d{4})', '$3-$1-$2'"
_DAY_FIRST = r"r'\A(\d\d)/(0\d|1[0-2])/(\d{4})', '$3-$2-$1'"


def _looks_iso(text: str) -> str:
    """Check for ISO format using byte comparisons, which are much cheaper than a regex.

    Only zero-padded ISO strings can both pass these checks and be cast successfully.
    """
    date = [
        f"{text} >= '1'",
        byte_in_range(text, 5, "-"),
        byte_in_range(text, 8, "-"),
        byte_in_range(text, 10, "0", "9"),
    ]
    time = [
        f"octet_length({text}) IN (16, 19)",
        byte_in_range(text, -3, ":"),
        byte_in_range(text, -1, "0", "9"),
    ]
    return (
        f"{' AND '.join(date)} AND (octet_length({text}) = 10 OR {' AND '.join(time)})"
    )


def parse_time(text: str, day_first: bool = False) -> str:
    """Parse a till timestamp string, returning null if it is invalid or in an unsupported format.

    The date is yyyy-MM-dd, MM/dd/yyyy or dd/MM/yyyy, optionally followed by a space or 'T' and HH:mm or
    HH:mm:ss. Ambiguous slash-separated dates are parsed month first unless ``day_first`` is set.
    """
    preferred, fallback = (
        (_DAY_FIRST, _MONTH_FIRST) if day_first else (_MONTH_FIRST, _DAY_FIRST)
    )
    normalised = (
        f"regexp_replace(regexp_replace({strip(text)}, {preferred}), {fallback})"
    )
    iso_text = case_when(
        [(_looks_iso(text), text), (f"{text} RLIKE {_TIMESTAMP_PATTERN}", normalised)]
    )
    return f"try_cast({iso_text} AS timestamp_ntz)"


def calendar_date(timestamp: str) -> str:
    """Extract the local date from a timestamp."""
    return f"CAST({timestamp} AS date)"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month, for use as a compact grouping key."""
    return f"trunc({calendar_date(timestamp)}, 'month')"


def month_label(date: str) -> str:
    """Format a date as yyyy-MM."""
    return f"substr(CAST({date} AS string), 1, 7)"


def day_number(timestamp: str) -> str:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({calendar_date(timestamp)}) + 1)"


def day_name(day_of_week: str) -> str:
    """Return the English weekday name for a :func:`day_number`."""
    return f"elt({day_of_week}, {literals(WEEKDAYS)})"


def daypart(timestamp: str) -> str:
    """Return the name of the daypart that the timestamp falls in."""
    return first_matching_label(
        {name: f"hour({timestamp}) < {end}" for name, end in DAYPART_ENDS.items()}
    )


def has_clock_time(timestamp: str) -> str:
    """Check whether the timestamp has a time of day other than 00:00, which is what date-only values parse to."""
    return f"(hour({timestamp}) > 0 OR minute({timestamp}) > 0)"


def whole_days_between(start: str, end: str) -> str:
    """Return the number of full 24-hour days from ``start`` to the later timestamp ``end``."""
    return f"CAST(extract(DAY FROM {end} - {start}) AS bigint)"
