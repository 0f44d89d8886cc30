"""Finding personal data in text, in SQL alone and without a shuffle.

A pattern proposes spans, a check on the matched value (a checksum where the kind has one) confirms them, and the
words nearby move their score. Kinds that look like any other number start too low to be reported without such words.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from menuledger.functions.sql import literal
from menuledger.llm.corpus import select_texts
from menuledger.operators.frames import with_columns

MIN_SCORE = 0.4
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Words that suggest a value is a placeholder or identifies something other than a person.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "test",
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
)

_DIGITS = "regexp_replace(value, '[^0-9]', '')"


def _bind_once(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated only once.

    The optimizer would inline a plain column into every loop that references it.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _fold_symbols(characters: str, step_expr: str) -> str:
    """Build a SQL expression that folds ``step_expr`` over ``characters``, accumulating into ``total``.

    The step can reference ``symbol`` (0-9, or 10-35 for A-Z) and ``place`` (the zero-based position from the right).
    """
    entry = "named_struct('symbol', ascii(c) - IF(c > '9', 55, 48), 'place', length(characters) - 1 - k)"
    step_expr = step_expr.replace("symbol", "entry.symbol").replace(
        "place", "entry.place"
    )
    entries = f"transform(split(characters, ''), (c, k) -> {entry})"
    return _bind_once(
        "characters",
        characters,
        f"aggregate({entries}, 0, (total, entry) -> {step_expr})",
    )


def passes_luhn(digits: str) -> str:
    """Return a SQL predicate for the Luhn checksum of a payment card number."""
    return (
        _fold_symbols(
            digits,
            "total + IF(place % 2 = 0, symbol, 2 * symbol - IF(symbol > 4, 9, 0))",
        )
        + " % 10 = 0"
    )


def passes_mod_97(iban: str) -> str:
    """Return a SQL predicate for the mod-97 checksum of an IBAN written without spaces."""
    rotated = f"concat(substring({iban}, 5), left({iban}, 4))"
    return (
        _fold_symbols(rotated, "(total * IF(symbol > 9, 100, 10) + symbol) % 97")
        + " = 1"
    )


def passes_mod_11(digits: str) -> str:
    """Return a SQL predicate for the mod-11 checksum of a National Health Service (NHS) number."""
    return _fold_symbols(digits, "total + symbol * (place + 1)") + " % 11 = 0"


@dataclass(frozen=True)
class PiiRecognizer:
    """A Java regex ``pattern``, a SQL ``check`` on the matched ``value``, a base ``score`` and words that boost it.

    ``worth_a_look`` is a SQL prefilter: texts that fail it are not searched.
    """

    pattern: str
    check: str
    score: float
    context: tuple[str, ...]
    worth_a_look: str = "has_digit"


# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Stop at the country's IBAN length; otherwise a following uppercase word would match as an extra group.
_IBAN_PATTERNS = [
    *(
        rf"(?:{codes.replace(' ', '|')})..(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES.items()
    ),
    r"....(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
]
_FORMATTED_CARD_PATTERN = (
    r"(?:[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})"
)
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_IP_CONTEXT_WORDS = (
    "ip",
    "ipv4",
    "ipv6",
    "address",
    "host",
    "client",
    "server",
    "login",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long alphanumeric runs.
PII_RECOGNIZERS = {
    "email": PiiRecognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "TRUE",
        0.8,
        ("email", "mail", "mailto", "contact", "courriel", "correo"),
        worth_a_look="contains(text, '@')",
    ),
    "ip": PiiRecognizer(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, FALSE))",
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    "card": PiiRecognizer(
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) BETWEEN 13 AND 19 AND {passes_luhn(_DIGITS)}",
        0.7,
        _CARD_CONTEXT_WORDS,
    ),
    "phone": PiiRecognizer(
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    "iban": PiiRecognizer(
        rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_IBAN_PATTERNS)})\b",
        "length(replace(value, ' ')) BETWEEN 15 AND 34 AND "
        + passes_mod_97("replace(value, ' ')"),
        0.8,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    # Next to an expiry date or security code, the "card" pattern matches one long number that fails validation.
    "card_among_digits": PiiRecognizer(
        rf"(?=[2-6])(?<![0-9])(?:(?<=[0-9][ -]){_FORMATTED_CARD_PATTERN}(?![0-9])|{_FORMATTED_CARD_PATTERN}(?=[ -][0-9]))",
        passes_luhn(_DIGITS),
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    # Global, private and link-local addresses; an address with fewer than eight groups must contain one "::".
    "ipv6": PiiRecognizer(
        r"[23fF](?<![0-9A-Za-z].)[0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}+){1,7}+(?!:?[0-9A-Za-z])",
        "size(split(value, '::')) = IF(size(split(value, ':+')) = 8, 1, 2)",
        0.6,
        _IP_CONTEXT_WORDS,
        worth_a_look="contains(text, ':')",
    ),
    "ssn": PiiRecognizer(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "value NOT RLIKE '^(000|666|9)|-00-|0000$'",
        0.3,
        ("ssn", "social security", "taxpayer"),
    ),
    "nhs": PiiRecognizer(
        r"(?<![0-9-])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}(?!-?[0-9])",
        passes_mod_11(_DIGITS),
        0.2,
        ("nhs", "patient"),
    ),
    "local_phone": PiiRecognizer(
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|(?<!\()[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        f"left({_DIGITS}, 1) > '1'",
        0.2,
        _PHONE_CONTEXT_WORDS,
    ),
}


def _prefix_scan(numbers: str, combine_template: str) -> str:
    """Build a SQL prefix scan (running sum or maximum) over an array of non-negative numbers.

    ``combine_template`` combines ``n`` with ``{earlier}``. The scan doubles its stride at each step, because
    appending to an array would take quadratic time.
    """
    step_expr = combine_template.format(
        earlier="coalesce(get(so_far, k - shiftleft(1, step)), 0)"
    )
    steps = "sequence(0, CAST(log2(size(numbers)) AS int))"
    scan_expr = f"aggregate({steps}, numbers, (so_far, step) -> transform(so_far, (n, k) -> {step_expr}))"
    return _bind_once("numbers", numbers, scan_expr)


def _context_contains_any(words: tuple[str, ...]) -> str:
    return "nearby RLIKE " + literal(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
    )


def _find_spans(name: str, recognizer: PiiRecognizer, min_score: float) -> str:
    """Build a SQL expression for the spans detected by one recognizer.

    No built-in function returns the offsets of all matches, so they are computed from cumulative match and gap lengths.
    """
    pattern = literal(recognizer.pattern)
    context = f"concat(right(gaps[no], {CONTEXT_CHARS}), ' ', left(gaps[no + 1], {CONTEXT_CHARS}))"
    score_adjustment = f"IF({_context_contains_any(recognizer.context)}, {literal(CONTEXT_BOOST)}, 0) - IF({_context_contains_any(NEGATIVE_CONTEXT_WORDS)}, {literal(CONTEXT_PENALTY)}, 0)"
    score = _bind_once(
        "nearby",
        context,
        f"CAST(greatest(0, least(1, {literal(recognizer.score)} + {score_adjustment})) AS double)",
    )
    offset_fields = "'start', ends[no] - length(value), 'end', ends[no]"
    span = f"named_struct('kind', {literal(name)}, {offset_fields}, 'score', {score})"
    validated_spans = (
        f"transform(found, (value, no) -> IF({recognizer.check}, {span}, NULL))"
    )
    end_offsets = _prefix_scan(
        "transform(found, (value, no) -> length(gaps[no]) + length(value))",
        "n + {earlier}",
    )
    spans_with_offsets = _bind_once(
        "gaps",
        f"split(text, {pattern})",
        _bind_once("ends", end_offsets, validated_spans),
    )
    spans = _bind_once(
        "found",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"IF(size(found) > 0, {spans_with_offsets}, array())",
    )
    return f"filter(IF({recognizer.worth_a_look}, {spans}, array()), span -> span.score >= {literal(min_score)})"


def _with_spans(
    docs: DataFrame, kinds: Mapping[str, PiiRecognizer], min_score: float
) -> DataFrame:
    texts = with_columns(select_texts(docs), has_digit="text RLIKE '[0-9]'")
    return with_columns(
        texts,
        spans=f"concat({', '.join(_find_spans(name, recognizer, min_score) for name, recognizer in kinds.items())})",
    )


def find_personal_data(
    docs: DataFrame,
    kinds: Mapping[str, PiiRecognizer] = PII_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans`` (``kind``, ``start``, ``end``, ``score``), by kind and start.

    Offsets are zero-based code points with an exclusive end. Within a kind, matches are leftmost and non-overlapping,
    and substrings of a match that fails validation are not retried; spans of different kinds may overlap. The context
    window stops at the adjacent match of the same kind. At the default ``min_score``, context cannot suppress a
    validated email, ip, card, phone or iban. Null or empty text has no spans.
    """
    return _with_spans(docs, kinds, min_score).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame,
    kinds: Mapping[str, PiiRecognizer] = PII_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Like :func:`find_personal_data`, but also return ``text`` with each span replaced by a marker like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's marker.
    """
    # ``reach[k]`` is the maximum end offset of the spans before span k. Slice a character array because, unlike a
    # string, it can seek to an offset in constant time.
    preceding_text = (
        "array_join(slice(characters, reach[k] + 1, span.start - reach[k]), '')"
    )
    segments = f"transform(ordered, (span, k) -> IF(span.start < reach[k], '', concat({preceding_text}, span.marker)))"
    joined_text = f"concat(array_join({segments}, ''), substring(text, element_at(reach, -1) + 1))"
    running_max_end = _prefix_scan(
        "array_prepend(ordered.end, 0)", "greatest(n, {earlier})"
    )
    spans_with_markers = "transform(spans, s -> struct(s.start AS start, s.end AS end, concat('[', upper(s.kind), ']') AS marker))"
    redacted_text = _bind_once("characters", "split(text, '')", joined_text)
    redacted_text = _bind_once(
        "ordered",
        f"sort_array({spans_with_markers})",
        _bind_once("reach", running_max_end, redacted_text),
    )
    docs_with_spans = _with_spans(docs, kinds, min_score)
    return docs_with_spans.selectExpr(
        "doc_id", f"IF(size(spans) = 0, text, {redacted_text}) AS text", "spans"
    )
