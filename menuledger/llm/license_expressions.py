"""Parse and evaluate SPDX licence expressions, such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class LicenseTerms(IntEnum):
    """Licence categories, ordered from most restrictive to most permissive."""

    RESERVED = 0
    UNKNOWN = 1
    RESTRICTED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5
    PUBLIC_DOMAIN = 6


# Licence families grouped by their terms. Identifiers are assigned to a family by longest prefix match.
LICENSE_FAMILIES = {
    LicenseTerms.RESERVED: "reserved proprietary",
    LicenseTerms.RESTRICTED: "cc-by-nc cc-by-nd busl sspl",
    LicenseTerms.COPYLEFT: "gpl agpl gfdl eupl osl odbl cc-by-sa",
    LicenseTerms.WEAK_COPYLEFT: "lgpl mpl epl cddl ofl",
    LicenseTerms.PERMISSIVE: "mit apache bsd isc zlib bsl artistic python psf cc-by odc-by",
    LicenseTerms.PUBLIC_DOMAIN: "public-domain cc0 unlicense 0bsd wtfpl pddl",
}
# Exception identifier prefixes. Linking exceptions let other code use a copyleft work; limiting ones restrict use.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "ecos-exception",
    "font-exception",
    "freertos-exception",
    "gcc-exception",
    "gpl-3.0-linking-exception",
    "libtool-exception",
    "linux-syscall-note",
    "llvm-exception",
    "ocaml-lgpl-linking-exception",
    "swift-exception",
    "wxwindows-exception",
)
LIMITING_EXCEPTIONS = ("commons-clause",)
_FAMILY_TERMS = {
    family: terms
    for terms, families in LICENSE_FAMILIES.items()
    for family in families.split()
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")


class ExpressionResult(NamedTuple):
    """The most permissive ``terms`` that an expression allows, and the ``licenses`` that it references."""

    terms: LicenseTerms
    licenses: frozenset[str]


class MalformedExpressionError(ValueError):
    """Raised when an expression has a missing or invalid operand, or an unclosed parenthesis."""


def get_license_terms(identifier: str) -> LicenseTerms:
    """Return the terms for a lowercase licence identifier, with or without a version."""
    parts = identifier.rstrip("+").split("-", 3)
    families = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (_FAMILY_TERMS[family] for family in families if family in _FAMILY_TERMS),
        LicenseTerms.UNKNOWN,
    )


def apply_license_exception(terms: LicenseTerms, exception: str) -> LicenseTerms:
    """Apply a lowercase exception to ``terms``. An unrecognised one could say anything, so caps them at UNKNOWN."""
    if exception.startswith(LINKING_EXCEPTIONS):
        return LicenseTerms.WEAK_COPYLEFT if terms is LicenseTerms.COPYLEFT else terms
    return min(
        terms,
        (
            LicenseTerms.RESTRICTED
            if exception.startswith(LIMITING_EXCEPTIONS)
            else LicenseTerms.UNKNOWN
        ),
    )


def _tokenize(text: bytes, start: int) -> Iterator[str]:
    while match := _TOKEN.match(text, start):
        yield match[1].decode().lower()
        start = match.end()


def to_postfix(text: bytes, start: int = 0) -> list[str]:
    """Convert the expression at ``start`` to postfix using the shunting-yard algorithm. WITH binds tightest, then AND.

    Parsing stops at the end of the line, or where a complete expression is followed by anything but an operator.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in _tokenize(text, start):
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise MalformedExpressionError("A licence or a closing bracket is missing")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> ExpressionResult:
    """Evaluate a postfix expression. OR takes the more permissive terms and AND the more restrictive."""
    stack: list[str | LicenseTerms] = []
    licenses = set()

    def pop_terms() -> LicenseTerms:
        operand = stack.pop()
        if isinstance(operand, LicenseTerms):
            return operand
        licenses.add(operand)
        return get_license_terms(operand)

    for token in postfix:
        if token == "with":
            if not isinstance(exception := stack.pop(), str) or not isinstance(
                stack[-1], str
            ):
                raise MalformedExpressionError(
                    "WITH joins one licence and one exception"
                )
            stack.append(apply_license_exception(pop_terms(), exception))
        elif token in _PRECEDENCE:
            stack.append((max if token == "or" else min)(pop_terms(), pop_terms()))
        else:
            stack.append(token)
    return ExpressionResult(pop_terms(), frozenset(licenses))
