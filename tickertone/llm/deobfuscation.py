"""Transducers that deobfuscate identifiers while tracking the source offset of every character.

They handle the following, alone or in combination:

- Cyrillic, Greek, full-width and mathematical homoglyphs, digits of any script, and invisible characters;
- HTML character references (including double-escaped ones) and percent-encoded at signs, plus signs and dots;
- "at" and "dot" in brackets or between underscores, hyphens or spaces, before a domain with any TLD;
- digits and "plus" spelled out in English, German, French or Spanish.

A lower-case "at" between spaces is common in prose, so it is replaced only before a domain that is also obfuscated.
"""

from __future__ import annotations

import bisect
import html
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Letters and symbols from other scripts, paired with the ASCII characters they resemble.
_HOMOGLYPHS = (
    ("АВЕКМНОРСТХЅІЈ", "ABEKMHOPCTXSIJ"),
    ("аеорсухѕіјһԁԛԝ", "aeopcyxsijhdqw"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("αικνορυ", "aikvopu"),
    ("−。｡", "-.."),
)
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero|one|two|three|four|five|six|seven|eight|nine",
    "null|eins|zwei|drei|vier|fünf|sechs|sieben|acht|neun",
    "zéro|un|deux|trois|quatre|cinq|six|sept|huit|neuf",
    "cero|uno|dos|tres|cuatro|cinco|seis|siete|ocho|nueve",
)
# Words indicating that "at ... dot" is ordinary English rather than an email address.
_LITERAL_DOT_PREFIXES = "the|a|this|that|each|every|one|polka"

_BETWEEN_DIGITS = r"[ ().,0-9-]{0,24}"
_CARD_OR_IP_PATTERN = re.compile(
    r"\b(?:[0-9]{13,19}|[0-9]{4}(?:-[0-9]{4}){3}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.?[0-9])"
)
_SPACE_IN_NUMBER = re.compile(r"(?<=[0-9.]) [0-9]")
_ESCAPE = re.compile(
    r"&(?:amp;)?(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus);|%(?:40|2[BbEe])"
)


def _bracketed(names: str) -> str:
    return rf"[\[({{<] {{0,3}}(?:{names}) {{0,3}}[\])}}>]"


_BRACKETED_AT = _bracketed("at|@|arroba|arobase")
_BRACKETED_DOT = _bracketed(r"dot|\.|punkt|point|punto")
_GAP = r"[ \t]{1,8}"
_SPELLED_DOT = f"{_GAP}dot{_GAP}|_dot_|-dot-"
_NAMED_DOT = f"(?:{_GAP})?{_BRACKETED_DOT}(?:{_GAP})?|{_SPELLED_DOT}"
_SPACED_DOT = rf"{_GAP}\.{_GAP}"
_OBFUSCATED_DOT = f"{_NAMED_DOT}|{_SPACED_DOT}"
# Any run of letters can be a TLD. A dot between spaces may also end a sentence, so the TLD after it must either
# end its clause or be one of the original generic TLDs, which rarely start a sentence.
_TLD = r"[a-z]{2,24}\b"
_UNAMBIGUOUS_TLD = rf"{_TLD}(?![ \t]+[\w,])|(?:com|org|net|edu|gov)\b"
# The atomic group ends a label at its first obfuscated dot. Backtracking would multiply the work per label.
_DOMAIN_LABEL = rf"(?>[a-z0-9.-]{{1,63}}?(?={_OBFUSCATED_DOT}))"
_LAST_DOT_AND_TLD = f"(?:{_NAMED_DOT}){_TLD}|{_SPACED_DOT}(?:{_UNAMBIGUOUS_TLD})"
_OBFUSCATED_DOMAIN = rf"(?:{_DOMAIN_LABEL}(?>{_OBFUSCATED_DOT})){{0,4}}{_DOMAIN_LABEL}(?:{_LAST_DOT_AND_TLD})"
_ANY_DOMAIN = (
    rf"(?:[a-z0-9-]{{1,63}}+(?:\.|{_SPACED_DOT})){{1,5}}{_TLD}|{_OBFUSCATED_DOMAIN}"
)
_OBFUSCATED_AT = (
    f"(?:{_GAP})?{_BRACKETED_AT}(?:{_GAP})?"
    f"|(?:_at_|{_GAP}(?-i:AT|@){_GAP})(?={_ANY_DOMAIN})"
    rf"|(?:-at-|{_GAP}at{_GAP})(?!(?:{_LITERAL_DOT_PREFIXES})[ \t-])(?={_OBFUSCATED_DOMAIN})"
)

# Matches every text in which a transducer can recover a digit or an at sign. Compatible with RE2.
OBFUSCATION_PREFILTER = "|".join(
    [
        r"[^\x00-\x7F\xC0-\xFF]",
        rf"(?i:{_BRACKETED_AT}|{_BRACKETED_DOT}|{_SPELLED_DOT}|_at_)|{_SPACED_DOT}|[ \t]AT[ \t]|commat;",
        *(
            rf"(?i:\b(?:{names})(?:{_BETWEEN_DIGITS}(?:{names}))+\b)"
            for names in _DIGIT_NAMES
        ),
    ]
)


@cache
def _normalization_tables() -> tuple[dict[int, str], re.Pattern]:
    """Build a Unicode-to-ASCII translation table and a regex that matches invisible characters."""
    ascii_map = {
        ord(glyph): ascii_char
        for group in _HOMOGLYPHS
        for glyph, ascii_char in zip(*group, strict=True)
    }
    invisible = []
    for character in map(chr, range(0x80, sys.maxunicode + 1)):
        match unicodedata.category(character):
            case "Cn" | "Co" | "Cs":
                continue
            case "Cf":
                invisible.append(character)
            case "Nd":
                ascii_map[ord(character)] = str(unicodedata.digit(character))
            case "Pd":
                ascii_map[ord(character)] = "-"
            case _ if (
                len(normalized := unicodedata.normalize("NFKC", character)) == 1
                and normalized.isascii()
            ):
                ascii_map[ord(character)] = normalized
    return ascii_map, re.compile(f"[{''.join(invisible)}]+")


def _drop_invisible(text: str) -> Iterator[Edit]:
    return ((*match.span(), "") for match in _normalization_tables()[1].finditer(text))


def _decode_escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references and percent-encoded "@", "+" and ".", normalizing any decoded homoglyphs."""
    for match in _ESCAPE.finditer(text):
        escape = match[0].replace("amp;", "")
        character = (
            chr(int(escape[1:], 16))
            if escape.startswith("%")
            else html.unescape(escape)
        )
        yield *match.span(), character.translate(_normalization_tables()[0])


def _replace(pattern: str, replacement: str, text: str) -> Iterator[Edit]:
    return (
        (*match.span(), replacement)
        for match in re.finditer(pattern, text, re.IGNORECASE)
    )


def _decode_spelled_digits(names: str, text: str) -> Iterator[Edit]:
    """Decode one language's digit names when consecutive or adjacent to numerals. An isolated "one" is unchanged."""
    name_pattern = f"(?:{names})"
    run_pattern = (
        rf"\b{name_pattern}(?:{_BETWEEN_DIGITS}{name_pattern})+\b"
        rf"|(?:(?<=[0-9+])|(?<=[0-9][.-])){name_pattern}(?![^\W\d])"
        rf"|\b{name_pattern}(?=[.-]?[0-9])"
        rf"|(?<=[0-9] ){name_pattern}(?= [0-9])"
    )
    # Also consume the separator between digit names, so that "one nine two" becomes a single number.
    digit_pattern = re.compile(
        rf"(?:({names.replace('|', ')|(')}))(?:(?:, |[ -])(?={name_pattern}))?",
        re.IGNORECASE,
    )
    for run in re.finditer(run_pattern, text, re.IGNORECASE):
        for match in digit_pattern.finditer(text, *run.span()):
            yield *match.span(), str(match.lastindex - 1)


def _separate_numbers(text: str) -> Iterator[Edit]:
    """Delimit an unspaced card number or IP address from adjacent numbers so that they are not parsed as one."""
    boundaries = {
        pos
        for match in _CARD_OR_IP_PATTERN.finditer(text)
        for pos in (match.start() - 1, match.end())
    }
    return (
        (pos, pos + 1, ";")
        for pos in sorted(boundaries)
        if pos > 0 and _SPACE_IN_NUMBER.match(text, pos)
    )


_TRANSDUCERS: tuple[Transducer, ...] = (
    _decode_escapes,
    _drop_invisible,
    partial(_replace, _OBFUSCATED_AT, "@"),
    partial(_replace, _OBFUSCATED_DOT, "."),
    partial(_replace, rf"\bplus (?=[0-9]|(?:{'|'.join(_DIGIT_NAMES)})\b)", "+"),
    *(partial(_decode_spelled_digits, names) for names in _DIGIT_NAMES),
    _separate_numbers,
)


class _Rewrite:
    """The result of applying sorted, non-overlapping edits to a text, with the old and new span of each edit."""

    def __init__(self, text: str, edits: Iterable[Edit]) -> None:
        self._old, self._new = [(0, 0)], [(0, 0)]
        parts = []
        for start, end, replacement in edits:
            unchanged = text[self._old[-1][1] : start]
            position = self._new[-1][1] + len(unchanged)
            parts += [unchanged, replacement]
            self._old.append((start, end))
            self._new.append((position, position + len(replacement)))
        self.text = "".join([*parts, text[self._old[-1][1] :]])

    def origin(self, position: int) -> tuple[int, int]:
        """Return the span of the original text that produced the character at ``position``."""
        edit_idx = bisect.bisect_right(self._new, (position, sys.maxsize)) - 1
        offset = position - self._new[edit_idx][1]
        if offset < 0:
            return self._old[edit_idx]
        return self._old[edit_idx][1] + offset, self._old[edit_idx][1] + offset + 1


class DeobfuscatedText:
    """A ``text`` without homoglyphs, escapes, invisible characters, spelled digits or obfuscated at signs and dots."""

    def __init__(self, source: str) -> None:
        # Homoglyph replacement is one-to-one, so offsets are preserved.
        self.text = source.translate(_normalization_tables()[0])
        self._rewrites: list[_Rewrite] = []
        for transducer in _TRANSDUCERS:
            if edits := list(transducer(self.text)):
                self._rewrites.append(_Rewrite(self.text, edits))
                self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the deobfuscated text back to its span in the source text."""
        for rewrite in reversed(self._rewrites):
            start = rewrite.origin(start)[0]
            end = rewrite.origin(end - 1)[1]
        return start, end
