"""Text parsing and normalisation for court URLs, Nature of Suit (NOS) subjects and party names.

The patterns end in ``\\z`` because Java's ``$`` also matches before a final line break.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_SUBJECT = "Unknown"

# Map accented Latin letters to ASCII. Letters with a stroke have no Unicode decomposition, so are listed explicitly.
_ACCENT_FOLDING = {"ø": "o", "đ": "d", "ł": "l"} | {
    letter: plain
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern`` in ``text``, or null if unmatched or empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def court_slug(court_url: Column) -> Column:
    """Extract the slug from a URL ending in ``/courts/SLUG`` or ``/courts/SLUG/``, or null if there is no match."""
    return regexp_extract_or_null(court_url, r"/courts/([^/]+)/?\z")


def subject_or_unknown(subject: Column) -> Column:
    """Replace a null subject with ``Unknown``, leaving empty strings unchanged."""
    return F.coalesce(subject, F.lit(UNKNOWN_SUBJECT))


def subject_code(subject: Column) -> Column:
    """Extract the leading three-digit NOS code as an integer, or null if absent. Whitespace is not trimmed."""
    return regexp_extract_or_null(subject, r"\A([0-9]{3})").cast("int")


def title_case(text: Column) -> Column:
    """Capitalise every run of letters. Unlike ``initcap``, a word also starts after ``/`` or ``(``."""

    def capitalise(word: Column) -> Column:
        return F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0), capitalise),
        "",
    )


def clean_subject_title(subject: Column) -> Column:
    """Build a fallback title for a subject missing from the code lookups.

    Strips the leading code, replaces dashes with spaces and applies title case.
    """
    without_code = F.regexp_replace(subject, r"\A[0-9]{3}\s*[-·]?\s*", "")
    without_dashes = F.regexp_replace(without_code, r"\s*[-–]\s*", " ")
    return title_case(F.regexp_replace(without_dashes, r"\A\s+|\s+\z", ""))


def subject_label(code: Column, title: Column) -> Column:
    """Format a code and title as a label, such as ``830 · Patent``."""
    return F.concat(code.cast("string"), F.lit(" · "), title)


def extract_chapter_code(subject: Column) -> Column:
    """Extract the leading two-digit chapter code from a subject, or null if absent."""
    return regexp_extract_or_null(subject, r"\A([0-9]{2})")


def prefix_chapter_title(subject: Column) -> Column:
    """A rough chapter name: ``365 Personal injury`` gives ``36x Personal``."""
    return F.concat(
        extract_chapter_code(subject), F.lit("x "), F.get(F.split(subject, " ", 3), 1)
    )


def party_key(name: Column) -> Column:
    """Lowercase a party name, then collapse and trim whitespace. Return null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"\s+", " ")), F.lit(""))


def plain_spelling(name: Column) -> Column:
    """Lowercase a party name and strip accents, punctuation and a trailing "et al."; return null if empty."""
    translated = F.translate(
        F.lower(name), "".join(_ACCENT_FOLDING), "".join(_ACCENT_FOLDING.values())
    )
    unaccented = F.when(
        F.octet_length(name) == F.length(name), F.lower(name)
    ).otherwise(translated)
    words = F.regexp_replace(
        F.regexp_replace(unaccented, r"[.'’\p{M}]", ""), r"[^\p{L}\p{N}]+", " "
    )
    return F.nullif(F.trim(F.regexp_replace(words, r" et al ?\z", "")), F.lit(""))
