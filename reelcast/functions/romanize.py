"""Transliteration of non-Latin scripts to readable ASCII.

Transliterations come from ICU, which ships with Spark. Each character of an alphabet is looked up
in ICU once; the text itself is transformed with native Spark expressions.
"""

import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.text import folding_table, is_ascii, transliterate_to_ascii

# Cyrillic and Greek use the common romanizations (zh, th); all other scripts use ICU's defaults.
ICU_RULES = "Russian-Latin/BGN; Greek-Latin/UNGEGN; Any-Latin; Latin-ASCII"

# In isolation, ICU would transliterate these Cyrillic letters in their word-initial form ("ye").
CYRILLIC_VOWEL_OVERRIDES = {"е": "e", "Е": "E", "ё": "yo", "Ё": "Yo"}

# Context-dependent kana: small vowels and small ya, yu and yo merge with the preceding
# syllable, and small tsu doubles the following consonant.
DIGRAPH_KANA = {
    "a": "ぁァ",
    "i": "ぃィ",
    "u": "ぅゥ",
    "e": "ぇェ",
    "o": "ぉォ",
    "ya": "ゃャ",
    "yu": "ゅュ",
    "yo": "ょョ",
}
GEMINATION_KANA = "っッ"

_MERGE = "\x01"
_DOUBLE = "\x02"
_CAPITALS = "\x03"

# Separate Chinese syllables with spaces and map the Greek digraph omicron upsilon to "ou".
# Mark both ends of uppercase runs so that "Zh" inside them can become "ZH".
_PRE_TRANSLITERATION_RULES = (
    (r"(\p{IsHan})(?=\p{IsHan})", "$1 "),
    (_CAPITALS, ""),
    (
        r"[\p{Lu}&&\P{IsLatin}](?:\p{M}*+[\p{Lu}&&\P{IsLatin}](?!\p{Ll}))++",
        f"{_CAPITALS}$0{_CAPITALS}",
    ),
    ("(?<=[οΟ])[υύ]", "u"),
    ("(?<=Ο)[ΥΎ]", "U"),
)

# Applied in order: shi + ya gives sha, ki + ya gives kya, small tsu + to gives tto.
_POST_TRANSLITERATION_RULES = (
    (f"(?<=sh|ch|j)i{_MERGE}y|(?<=[a-z])[aiueo]{_MERGE}", ""),
    (f"{_DOUBLE}(?=ch)", "t"),
    (f"{_DOUBLE}([b-df-hj-np-tv-z])", "$1$1"),
    (f"[{_MERGE}{_DOUBLE}]", ""),
)


def build_romanization_map(
    spark: SparkSession, alphabet: Iterable[str]
) -> dict[str, str]:
    """Map the alphabet's characters and their composed forms to ASCII. Latin letters are only ASCII-folded."""
    overrides = (
        folding_table()
        | CYRILLIC_VOWEL_OVERRIDES
        | dict.fromkeys(GEMINATION_KANA, _DOUBLE)
    )
    overrides |= {
        kana: _MERGE + romaji
        for romaji, forms in DIGRAPH_KANA.items()
        for kana in forms
    }
    characters = sorted(_expand_compositions(set(alphabet)))
    transliterator = getattr(spark._jvm, "com.ibm.icu.text.Transliterator").getInstance(
        ICU_RULES
    )
    icu_outputs = transliterator.transliterate("\n".join(characters)).split("\n")
    pairs = zip(characters, icu_outputs, strict=bool(characters))
    return {
        character: overrides.get(character)
        or _normalize_transliteration(character, icu_output)
        for character, icu_output in pairs
    }


@cache
def _get_composition_map() -> dict[str, str]:
    """Map letter and combining mark pairs to precomposed characters. Skip Latin, whose marks are stripped anyway."""
    decompositions = (
        (chr(code_point), unicodedata.decomposition(chr(code_point)).split())
        for code_point in range(0x370, 0x20000)
    )
    return {
        "".join(chr(int(part, 16)) for part in parts): character
        for character, parts in decompositions
        if len(parts) == 2
        and not parts[0].startswith("<")
        and not unicodedata.name(character).startswith("LATIN")
    }


def _expand_compositions(characters: set[str]) -> set[str]:
    composed = {
        character
        for pair, character in _get_composition_map().items()
        if characters.issuperset(pair)
    }
    return (
        characters
        if composed <= characters
        else _expand_compositions(characters | composed)
    )


def _normalize_transliteration(character: str, icu_output: str) -> str:
    replacement = icu_output.encode("ascii", "ignore").decode()
    if character.isalpha():
        replacement = "".join(filter(str.isalnum, replacement))
    # In Indic scripts a consonant has an inherent "a", which a vowel sign replaces and a virama suppresses.
    if any(
        mark_type in unicodedata.name(character, "")
        for mark_type in ("VOWEL SIGN", "SIGN VIRAMA")
    ):
        return _MERGE + replacement
    return replacement.capitalize() if character.isupper() else replacement


def romanize(text: Column, replacements: Mapping[str, str]) -> Column:
    """Romanize text using a map from :func:`build_romanization_map`. Unmapped non-ASCII (e.g. emoji) is dropped."""
    preprocessed = _apply_regex_rules(
        _compose_marks(text, set(replacements)), _PRE_TRANSLITERATION_RULES
    )
    segments = F.split(
        _apply_regex_rules(
            transliterate_to_ascii(preprocessed, replacements),
            _POST_TRANSLITERATION_RULES,
        ),
        _CAPITALS,
    )
    cased_segments = F.transform(
        segments,
        lambda segment, index: F.when(index % 2 == 1, F.upper(segment)).otherwise(
            segment
        ),
    )
    return F.when(is_ascii(text), text).otherwise(F.array_join(cased_segments, ""))


def _compose_marks(text: Column, alphabet: set[str]) -> Column:
    """Compose letters with combining marks, which can change pronunciation: "ha" with a handakuten is "pa"."""
    compositions = {
        pair: character
        for pair, character in _get_composition_map().items()
        if alphabet.issuperset(pair)
    }
    if not compositions:
        return text
    composition_map = F.str_to_map(
        F.lit(
            ",".join(f"{pair}:{character}" for pair, character in compositions.items())
        )
    )

    def compose_or_append(acc: Column, character: Column) -> Column:
        composed = F.try_element_at(
            composition_map, F.concat(F.right(acc, F.lit(1)), character)
        )
        return F.coalesce(
            F.concat(F.left(acc, F.length(acc) - 1), composed), F.concat(acc, character)
        )

    def compose_segment(segment: Column) -> Column:
        return F.when(
            segment.rlike(r"\p{M}"),
            F.aggregate(F.split(segment, ""), F.lit(""), compose_or_append),
        ).otherwise(segment)

    segments = F.regexp_extract_all(
        text, F.lit(r"\P{M}?\p{M}++|(?:\P{M}(?!\p{M}))++"), 0
    )
    return F.array_join(F.transform(segments, compose_segment), "")


def _apply_regex_rules(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text
