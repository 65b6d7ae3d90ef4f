"""Text cleaning: ASCII folding and name comparison."""

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII replacements for letters and punctuation that have no Unicode decomposition.
SPECIAL_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "đ": "d",
    "Đ": "D",
    "ð": "d",
    "Ð": "D",
    "þ": "th",
    "Þ": "Th",
    "ı": "i",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "–": "-",
    "—": "--",
}

# Beyond the first two Unicode planes, nothing decomposes to a Latin letter.
_END_OF_LATIN_FORMS = 0x20000

# Private-use code points from Unicode plane 15 serve as placeholders for multi-character replacements.
_FIRST_PLACEHOLDER_CODE_POINT = 0xF0000
_PLACEHOLDER_PATTERN = r"[\x{F0000}-\x{FFFFF}]"
_TRANSLITERATION_SEPARATOR = "\x1f"


def fold_to_ascii(text: Column, extra: Mapping[str, str] | None = None) -> Column:
    """Strip accents and transliterate special letters to ASCII; null becomes the empty string.

    The result is the text's compatibility decomposition (NFKD) with ``SPECIAL_TRANSLITERATIONS``
    applied and every other non-ASCII character dropped. Case and whitespace are preserved. ``extra``
    adds or overrides replacements for individual characters.
    """
    return transliterate_to_ascii(text, {**folding_table(), **(extra or {})})


@cache
def folding_table() -> dict[str, str]:
    """Map non-ASCII characters to their ASCII equivalents, where one exists."""
    special_table = str.maketrans(SPECIAL_TRANSLITERATIONS)
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(0x80, _END_OF_LATIN_FORMS))
    )
    table = dict(SPECIAL_TRANSLITERATIONS)
    for character in decomposable:
        replacement = (
            unicodedata.normalize("NFKD", character)
            .translate(special_table)
            .encode("ascii", "ignore")
        )
        if replacement:
            table[character] = replacement.decode()
    return table


def transliterate_to_ascii(text: Column, replacements: Mapping[str, str]) -> Column:
    """Transliterate non-ASCII characters using ``replacements`` and drop unmapped ones.

    ``translate`` only maps characters one-to-one, so multi-character replacements go through a placeholder
    code point that indexes into an array. Both steps take constant time per character regardless of
    the mapping's size, and are skipped for ASCII-only text. Null becomes the empty string.
    """
    replacements = {
        character: replacement
        for character, replacement in replacements.items()
        if replacement
    }
    multichar_replacements = sorted(
        {replacement for replacement in replacements.values() if len(replacement) > 1}
    )
    placeholders = {
        replacement: chr(_FIRST_PLACEHOLDER_CODE_POINT + index)
        for index, replacement in enumerate(multichar_replacements)
    }
    multichar_lookup = F.split(
        F.lit(_TRANSLITERATION_SEPARATOR.join(multichar_replacements)),
        _TRANSLITERATION_SEPARATOR,
    )

    translated = F.translate(
        F.regexp_replace(text, _PLACEHOLDER_PATTERN, ""),
        "".join(replacements),
        "".join(
            placeholders.get(replacement, replacement)
            for replacement in replacements.values()
        ),
    )
    segments = F.regexp_extract_all(
        translated, F.lit(rf"[\x00-\x7F]+|{_PLACEHOLDER_PATTERN}"), 0
    )
    ascii_segments = F.transform(
        segments,
        lambda segment: F.coalesce(
            F.get(multichar_lookup, F.ascii(segment) - _FIRST_PLACEHOLDER_CODE_POINT),
            segment,
        ),
    )
    return (
        F.when(is_ascii(text), text)
        .when(text.isNotNull(), F.array_join(ascii_segments, ""))
        .otherwise("")
    )


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only ASCII characters."""
    return F.length(text) == F.octet_length(text)


def differs_from(name: Column, other: Column) -> Column:
    """Return 1 if ``name`` is non-empty and differs from ``other``, else 0. Both must be non-null."""
    return (~name.isin(F.lit(""), other)).cast("int")


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces and tabs into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, "[ \t]+", " "))
