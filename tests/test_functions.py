"""Tests for column expressions, using plain Python as the reference where possible."""

import csv
import itertools
import sys
import unicodedata
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelcast.functions import fields, keys, labels, numbers, text, times
from reelcast.functions.romanize import build_romanization_map, romanize
from reelcast.plans.titles import fold_titles_ascii, romanize_titles
from reelcast.sources.catalog import Catalog
from tests.support import NAN, make_df, collect_tuples


def apply(spark, function, values, dtype="string"):
    df = make_df(spark, [(value,) for value in values], f"value {dtype}")
    return [result for (result,) in collect_tuples(df.select(function(F.col("value"))))]


def assert_function_outputs(spark, function, cases, dtype="string"):
    assert dict(zip(cases, apply(spark, function, cases, dtype))) == cases


def test_parse_integer(spark):
    valid = {"7": 7, " +007 ": 7, "-3": -3, "9" * 18: 10**18 - 1}
    invalid = [
        "9" * 19,
        "95.5",
        "95 min",
        "\\N",
        "",
        " ",
        "\t7",
        "7\n",
        "７",
        "1e3",
        "--1",
        None,
    ]
    assert_function_outputs(
        spark, numbers.parse_integer, valid | dict.fromkeys(invalid)
    )


def test_strict_parsing_rejects_non_integers_except_null_and_null_marker(spark):
    assert_function_outputs(
        spark, numbers.parse_integer_strictly, {"1": 1, "\\N": None, None: None}
    )
    with pytest.raises(SparkRuntimeException, match="not an integer: 'abc'"):
        make_df(spark, [("abc",)], "value string").select(
            numbers.parse_integer_strictly(F.col("value"))
        ).collect()


def test_parse_decimal_and_boolean(spark):
    assert_function_outputs(
        spark,
        numbers.parse_decimal,
        {" -1.50 ": -1.5, "4": 4.0} | dict.fromkeys(["4.", ".5", "1e3", "NaN", "4/5"]),
    )
    assert_function_outputs(
        spark,
        numbers.parse_boolean,
        {"TRUE": True, "fAlse": False} | dict.fromkeys(["1", " true", "t", None]),
    )


def test_truncate_rounds_toward_zero_at_any_magnitude(spark):
    values = [1.9, -1.9, 0.0, 1e300, NAN, None]
    assert apply(spark, numbers.truncate, values, "double") == [
        1.0,
        -1.0,
        0.0,
        1e300,
        None,
        None,
    ]


def test_title_keys_are_zero_padded_without_truncation(spark):
    cases = {
        0: "tt0000000",
        3: "tt0000003",
        1234567: "tt1234567",
        12345678: "tt12345678",
        None: None,
    }
    assert_function_outputs(spark, keys.title_key, cases, "bigint")
    assert_function_outputs(
        spark,
        keys.is_title_key,
        {
            "tt0000003": True,
            "tt000003": False,
            "tt0000003\n": False,
            "TT0000003": False,
        },
    )


def test_predicted_label_is_false_only_below_threshold(spark):
    assert apply(spark, labels.predicted_label, [0.4999, 0.5, NAN, None], "double") == [
        False,
        True,
        True,
        True,
    ]


def test_calendar_fields_are_in_utc(spark):
    timestamps = [
        datetime(2019, 12, 31, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        None,
    ]
    assert apply(spark, times.utc_year, timestamps, "timestamp") == [2019, 1969, None]
    assert apply(spark, times.utc_month, timestamps, "timestamp") == [
        date(2019, 12, 1),
        date(1969, 12, 1),
        None,
    ]


def test_out_of_range_epoch_seconds_return_null(spark):
    assert_function_outputs(
        spark,
        times.from_epoch_seconds,
        {60: datetime(1970, 1, 1, 0, 1, tzinfo=UTC), 10**17: None},
        "bigint",
    )


def test_split_csv_matches_python_on_all_short_lines(spark):
    lines = [
        "".join(line)
        for length in range(1, 7)
        for line in itertools.product('a," \\', repeat=length)
    ]
    assert apply(spark, fields.split_csv, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_split_csv_handles_very_long_quoted_field(spark):
    field = 'a,"' * 200_000
    assert apply(
        spark, fields.split_csv, ['x,"' + field.replace('"', '""') + '",']
    ) == [["x", field, ""]]


def test_split_unquoted_treats_delimiter_as_literal(spark):
    assert apply(
        spark, lambda line: fields.split_unquoted(line, "|."), ['a|."b|.c"|.']
    ) == [["a", '"b', 'c"', ""]]


def reference_ascii_fold(value):
    translation_table = str.maketrans(text.SPECIAL_TRANSLITERATIONS)
    return (
        unicodedata.normalize("NFKD", value)
        .translate(translation_table)
        .encode("ascii", "ignore")
        .decode()
    )


def test_ascii_folding_matches_python_on_all_of_unicode(spark):
    characters = "".join(
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint <= 0xDFFF
    )
    chunks = [
        characters[start : start + 200] for start in range(0, len(characters), 200)
    ]
    assert apply(spark, text.fold_to_ascii, chunks) == [
        reference_ascii_fold(chunk) for chunk in chunks
    ]


def test_ascii_folding_examples(spark):
    cases = {
        "Amélie": "Amelie",
        "Straße": "Strasse",
        " ǽ—ﬁ½ ": " ae--fi12 ",
        "Москва": "",
        None: "",
    }
    assert_function_outputs(
        spark, text.fold_to_ascii, cases | {"é" * 50_000 + "ß": "e" * 50_000 + "ss"}
    )
    assert_function_outputs(
        spark,
        lambda value: text.fold_to_ascii(value, {"ä": "ae", "€": "EUR"}),
        {"Bär 5€": "Baer 5EUR"},
    )


def test_romanize_transliterates_non_latin_scripts(spark):
    cases = {
        "Жуков и Щукин": "Zhukov i Shchukin",
        "Привет": "Privet",
        "ЖУКОВ, Ж. и ЁЖ": "ZHUKOV, Zh. i YOZH",
        **{
            unicodedata.normalize(form, word): romanized
            for word, romanized in {
                "パン": "pan",
                "Война": "Voyna",
                "ΘΆΛΑΣΣΑ": "THALASSA",
                "한국": "hangug",
            }.items()
            for form in ("NFC", "NFD")
        },
        "Θάλασσα": "Thalassa",
        "Μουσείο": "Mouseio",
        "नमस्ते": "namaste",
        "チケット": "chiketto",
        "きょう しゃしん": "kyou shashin",
        "マッチ ファン": "matchi fan",
        "北京": "bei jing",
        "서울": "seoul",
        "Straße, Café!": "Strasse, Cafe!",
        "Film 🎬": "Film ",
        None: "",
    }
    romanization_map = build_romanization_map(
        spark,
        {
            character
            for value in cases
            for character in value or ""
            if not character.isascii()
        },
    )
    assert_function_outputs(
        spark, lambda value: romanize(value, romanization_map), cases
    )


def test_romanization_map_stays_aligned_for_large_character_set(spark):
    characters = [
        chr(codepoint)
        for codepoint in range(0x80, 0x30000)
        if unicodedata.category(chr(codepoint)) not in ("Cs", "Cn")
    ]
    romanization_map = build_romanization_map(spark, characters)
    assert all(romanized.isascii() for romanized in romanization_map.values())
    assert_function_outputs(
        spark,
        lambda value: romanize(value, romanization_map),
        {"жθカ 京 힣": "zhthka jing hih"},
    )


def test_romanized_titles_are_ascii_and_preserve_all_words(spark, supplied):
    titles_df = Catalog(spark, supplied).titles.select(
        "tconst", "primary_title", "original_title"
    )
    names = {row[0]: row[1:] for row in collect_tuples(titles_df)}
    folded = {
        row[0]: row[1:] for row in collect_tuples(fold_titles_ascii(spark, supplied))
    }
    romanized = {
        row[0]: row[1:] for row in collect_tuples(romanize_titles(spark, supplied))
    }
    assert romanized.keys() == names.keys() and romanized != folded
    for key in names:
        for name, folded_name, romanized_name in zip(
            names[key], folded[key], romanized[key]
        ):
            assert romanized_name.isascii()
            assert len(romanized_name.split()) >= sum(
                any(map(str.isalpha, word)) for word in (name or "").split()
            )
            if all(
                "LATIN" in unicodedata.name(letter)
                for letter in filter(str.isalpha, name or "")
            ):
                assert romanized_name == folded_name
