"""Detect and mask PII (email addresses, IP addresses, payment cards, phone numbers), including obfuscated forms.

The detectors run on the original text and again on the deobfuscated text, whose spans are mapped
back to source offsets. A vectorised regex prefilter per batch skips texts that cannot contain
PII. Every pattern runs in linear time, and no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches
from tickertone.llm.deobfuscation import OBFUSCATION_PREFILTER, DeobfuscatedText
from tickertone.llm.texts import readable_text, unique_name


class Span(NamedTuple):
    """A PII match at code points ``[start, end)``. ``disguised`` is true if it was found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) < 4 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each PII kind. The first two patterns also consume incomplete matches, which
# their validators then reject; retrying at every position of a long run would take quadratic time.
_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}
KINDS = tuple(_DETECTORS)

_PREFILTER_PATTERN = re.compile("[0-9@]")


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's leftmost, non-overlapping matches that pass validation. Matches never span lines."""
    end = 0
    while candidate := _PREFILTER_PATTERN.search(text, end):
        start, end = text.rfind("\n", 0, candidate.start()) + 1, text.find(
            "\n", candidate.end()
        )
        end = len(text) if end < 0 else end
        for kind, (pattern, is_valid) in _DETECTORS.items():
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text, start, end)
                if is_valid(match[0])
            )


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, sorted by kind (in ``KINDS`` order) and then by position."""
    plain_spans = set(_detect(text))
    deobfuscated_spans, deobfuscated = set(), DeobfuscatedText(text)
    if deobfuscated.text != text:
        deobfuscated_spans = {
            (kind, *deobfuscated.source_span(*span))
            for kind, *span in _detect(deobfuscated.text)
        }
    spans = [
        Span(*span, disguised=span not in plain_spans)
        for span in plain_spans | deobfuscated_spans
    ]
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _scan_texts(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans of each text that contains PII."""
    is_candidate = pc.match_substring_regex(
        texts, f"{_PREFILTER_PATTERN.pattern}|{OBFUSCATION_PREFILTER}"
    )
    for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
        text = texts[row].as_py()
        if spans := find_spans(text):
            yield row, text, spans


def _find_spans_batch(texts: pa.Array) -> batches.Columns:
    spans_by_row = {row: spans for row, _, spans in _scan_texts(texts)}
    return [[spans_by_row.get(row, []) for row in range(len(texts))]]


def _mask(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _mask_batch(texts: pa.Array) -> batches.Columns:
    masked_by_row = {row: _mask(text, spans) for row, text, spans in _scan_texts(texts)}
    return [[masked_by_row.get(row) for row in range(len(texts))]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans``, an array of :class:`Span` values sorted by kind and position. It is empty for null text.

    Spans of different kinds may overlap, as may an obfuscated span and its unobfuscated part. See
    :mod:`~tickertone.llm.deobfuscation` for the supported obfuscations. Duplicate rows are scanned independently,
    empty input gives empty output, and run time is linear in text length.
    """
    schema = "pii_spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    return batches.with_computed_columns(
        docs, readable_text(), _find_spans_batch, schema
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Nulls and texts without PII are unchanged.

    Overlapping spans share the placeholder of the one that starts first.
    """
    masked_col = unique_name("masked")
    scanned_df = batches.with_computed_columns(
        docs, readable_text(), _mask_batch, f"{masked_col} string"
    )
    return scanned_df.withColumn("text", F.coalesce(masked_col, "text")).drop(
        masked_col
    )
