"""Detect licence notices and SPDX tags in text, in one pass of an Aho-Corasick automaton and without a shuffle.

Phrases match word by word, ignoring ASCII case and any ASCII punctuation or whitespace between the words, so a
notice is found across line breaks and comment markers.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from menuledger.functions.sql import literals
from menuledger.llm.corpus import select_texts
from menuledger.llm.license_expressions import (
    MalformedExpressionError,
    LicenseTerms,
    evaluate,
    get_license_terms,
    to_postfix,
)
from menuledger.llm.tasks import Batches, map_batches, slice_text_batches
from menuledger.operators.frames import with_columns

# The most generic notice phrases, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Names, URLs and well-known sentences of specific licences.
PHRASES = BASE_PHRASES | {
    "creative commons attribution": "cc-by",
    "creative commons by": "cc-by",
    "creativecommons.org/licenses/by": "cc-by",
    "creativecommons.org/publicdomain/zero": "cc0",
    "cc0 1.0": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "open database license": "odbl",
    "apache license": "apache",
    "apache.org/licenses": "apache",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted, free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
}
# The conditions that can follow "Attribution" in the name of a Creative Commons licence, in their usual spellings.
CC_CONDITIONS = {
    "nc": "nc|non?{gap}commercial(?: use)?",
    "nd": "nd|non?{gap}deriv(?:s|atives?)(?: works)?",
    "sa": "sa|share{gap}alike",
}
SPDX_TAG = "SPDX-License-Identifier"
MALFORMED_TAG_LABEL = "malformed-tag"
# Confidence that the text declares its licence, by match type.
TAG_SCORE = 1.0
PHRASE_SCORE = 0.7
MALFORMED_SCORE = 0.3

# Translation table that lowercases word bytes and maps all other bytes to spaces.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# Non-ASCII dashes and spaces are treated as word bytes, so the gap pattern must allow them.
_GAP = r"[ \x80-\xff]{0,8}"
_ANY_CONDITION = "|".join(
    f"(?P<{name}>{spellings.format(gap=_GAP)})"
    for name, spellings in CC_CONDITIONS.items()
)
_NEXT_CONDITION = re.compile(rf"{_GAP}(?:and )?(?:{_ANY_CONDITION})(?![a-z])")
_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), **dict.fromkeys(("phrase", "label", "terms"), pa.string())}
)
_SCAN_SCHEMA = "doc_id long, n_words long, notices array<struct<word: long, phrase: string, label: string, terms: string>>"


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so that phrases only match at word boundaries. Each byte becomes one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*phrases, SPDX_TAG]:
        key = _join_padded_words(phrase.encode().translate(_WORD_BYTE_TABLE).split())
        automaton.add_word(key, (len(key), phrase))
    automaton.make_automaton()
    return automaton


def _find_word_ends(text: bytes) -> np.ndarray:
    in_word = np.frombuffer(text.translate(_WORD_BYTE_TABLE) + b" ", np.uint8) != 0x20
    return np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1


def _parse_spdx_tag(text: bytes, tag_end: int) -> Iterator[tuple[str, LicenseTerms]]:
    """Yield each licence in a tag with the terms of the whole expression. Tags without a colon are ignored."""
    if text[tag_end : tag_end + 1] == b":":
        try:
            terms, licenses = evaluate(to_postfix(text, tag_end + 1))
        except MalformedExpressionError:
            terms, licenses = LicenseTerms.UNKNOWN, {MALFORMED_TAG_LABEL}
        yield from ((label, terms) for label in sorted(licenses))


def _append_cc_conditions(label: str, normalized_text: str, end: int) -> str:
    """Append the conditions that follow the phrase to a Creative Commons label. Other labels are unchanged."""
    conditions = set()
    while label == "cc-by" and (
        condition := _NEXT_CONDITION.match(normalized_text, end)
    ):
        conditions.add(condition.lastgroup)
        end = condition.end()
    return "-".join([label, *sorted(conditions)])


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton, phrases: Mapping[str, str]
) -> tuple[int, list[tuple]]:
    words = text.translate(_WORD_BYTE_TABLE).split()
    normalized_text = _join_padded_words(words)
    matches = sorted(
        (end + 1 - length, -end, phrase)
        for end, (length, phrase) in automaton.iter(normalized_text)
    )
    word_ends = (
        _find_word_ends(text)
        if any(phrase == SPDX_TAG for *_, phrase in matches)
        else None
    )
    notices, word_idx, prev_start, max_end = [], 0, 0, 0
    for start, negated_end, phrase in matches:
        word_idx, prev_start = (
            word_idx + normalized_text.count(" ", prev_start, start),
            start,
        )
        if phrase == SPDX_TAG:
            tag_end = int(word_ends[word_idx + SPDX_TAG.count("-")])
            notices += [
                (word_idx, SPDX_TAG, label, terms.name.lower())
                for label, terms in _parse_spdx_tag(text, tag_end)
            ]
        else:
            label = phrases[phrase]
            full_label = _append_cc_conditions(label, normalized_text, -negated_end)
            is_nested = -negated_end <= max_end or full_label != label
            notices.append(
                (
                    word_idx,
                    phrase,
                    label,
                    None if is_nested else get_license_terms(label).name.lower(),
                )
            )
            if full_label != label:
                notices.append(
                    (
                        word_idx,
                        phrase + full_label.removeprefix(label),
                        full_label,
                        get_license_terms(full_label).name.lower(),
                    )
                )
        max_end = max(max_end, -negated_end)
    return len(words), notices


def _scan_batches(batches: Batches, phrases: Mapping[str, str]) -> Batches:
    automaton = _build_automaton(phrases)
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        n_words, notices = zip(
            *(_scan_text(text, automaton, phrases) for text in texts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words),
                "notices": pa.array(notices, pa.list_(_NOTICE_TYPE)),
            }
        )


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``notices``, sorted ``labels``, ``terms`` and ``score``.

    A notice has a zero-based start index ``word``, a ``phrase``, a ``label`` and ``terms``. An SPDX tag produces one
    notice per licence. Overlapping phrases are all listed, but a phrase nested in a longer match has null terms.
    The document's terms are the strictest among its well-formed tags, falling back to its phrases. A text without
    notices, such as a null or empty one, has unknown terms and score 0.
    """
    scanned = map_batches(
        select_texts(docs),
        functools.partial(_scan_batches, phrases=dict(phrases)),
        _SCAN_SCHEMA,
    )
    terms_order_expr = (
        f"array({literals(terms.name.lower() for terms in LicenseTerms)})"
    )
    classified = with_columns(
        scanned,
        readable=f"filter(notices, notice -> notice.label <> '{MALFORMED_TAG_LABEL}')",
        tags=f"filter(readable, notice -> notice.phrase = '{SPDX_TAG}')",
        labels="array_sort(array_distinct(notices.label))",
        terms=f"coalesce(get(array_intersect({terms_order_expr}, IF(size(tags) > 0, tags, readable).terms), 0), 'unknown')",
        score=f"""CASE WHEN size(tags) > 0 THEN {TAG_SCORE}D WHEN size(readable) > 0 THEN {PHRASE_SCORE}D
                       WHEN size(notices) > 0 THEN {MALFORMED_SCORE}D ELSE 0D END""",
    )
    return classified.drop("readable", "tags")
