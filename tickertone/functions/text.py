"""Column expressions for tokenising headlines and parsing label counts stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT_ENTRY_PATTERN = r"""('[^']*+'|"[^"]*+") *+: *+([0-9]++)"""
# Possessive quantifiers prevent a stack overflow in the regex engine on long inputs.
_LABEL_COUNTS_PATTERN = (
    rf"\A\{{ *+(?:{_COUNT_ENTRY_PATTERN} *+(?:, *+{_COUNT_ENTRY_PATTERN} *+)*+)?\}}\z"
)


def words(text: Column) -> Column:
    """Tokenise text into lower-cased runs of consecutive ASCII letters.

    Tokens are extracted first because lower-casing maps a few non-ASCII characters to ASCII letters.
    """
    return F.transform(
        F.regexp_extract_all(text, F.lit("[A-Za-z]+"), 0), lambda word: F.lower(word)
    )


def is_label_counts(text: Column) -> Column:
    """Check that text has the format ``{'neutral': 2, "positive": 1}``, using a regex rather than evaluating it."""
    return text.rlike(_LABEL_COUNTS_PATTERN)


def extract_label_count(text: Column, label: str) -> Column:
    """Extract the last count for ``label`` from well-formed label counts: 0 if absent, null for null text."""
    entries = F.regexp_extract_all(text, F.lit(_COUNT_ENTRY_PATTERN), 0)
    matches = F.filter(
        entries,
        lambda entry: entry.startswith(f"'{label}'") | entry.startswith(f'"{label}"'),
    )
    digits = F.regexp_extract(
        F.try_element_at(matches, F.lit(-1)), _COUNT_ENTRY_PATTERN, 2
    )
    return F.when(text.isNotNull(), F.coalesce(digits, F.lit("0")).try_cast("bigint"))
