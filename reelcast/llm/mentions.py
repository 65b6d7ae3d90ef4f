"""Extract identifier mentions and their context patterns from text, using only DataFrame operations."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.corpus import document_key
from reelcast.llm.frames import let

# Regexes for PII that can be recognised without context. The lookbehinds and possessive quantifiers do not affect
# what matches; they keep runtime linear and stack depth constant on very long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Matches other potential identifiers: alphanumeric runs joined by punctuation that contain a digit or an @.
# Digit groups may also be separated by spaces and parentheses.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9])(?<![\p{L}0-9][._@+/-])(?=(?:\p{L}++[._+/-]?+)*+[0-9@])"
    r"[\p{L}0-9]++(?:(?:[._@+/-]|(?<=[0-9])[ ()]{1,2}(?=[0-9]))[\p{L}0-9]++)*+"
)
MIN_CANDIDATE_CHARS = 6
CONTEXT_CHARS = 48

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention: document ``key``, ``start``, ``end``, ``kind``, ``instance`` and ``patterns``.

    Valid ``PII_PATTERNS`` matches get the corresponding ``kind``. Candidates have a null ``kind`` and are
    kept only if they do not overlap such a match.
    """
    match_arrays = [
        _extract_matches(kind, regex)
        for kind, regex in [*PII_PATTERNS.items(), (None, CANDIDATE_PATTERN)]
    ]
    matches = (
        docs.where(F.col("text").rlike("[0-9@]"))
        .select(
            document_key(),
            F.flatten(F.array_compact(F.array(match_arrays))).alias("matches"),
        )
        .select("key", F.inline_outer("matches"))
        .where("value IS NOT NULL")
        .distinct()
    )
    offset_window = Window.partitionBy("key", "kind").orderBy("number")
    # Order PII matches by start and candidates by last character, so that each candidate's window
    # includes every match that starts before the candidate ends.
    overlap_window = Window.partitionBy("key").orderBy(
        F.expr("if(kind IS NULL, end - 1, start)")
    )
    return (
        matches.repartition("key")
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(offset_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .where(_is_valid(F.col("kind"), F.col("value")))
        .withColumn(
            "taken_until",
            F.max(F.expr("if(kind IS NULL, 0, end)")).over(overlap_window),
        )
        .where("kind IS NOT NULL OR taken_until <= start")
        .select(
            "key",
            "start",
            "end",
            "kind",
            hash_identifier("value"),
            _extract_context_patterns(F.col("before"), F.col("after")),
        )
    )


def hash_identifier(column_name: str) -> Column:
    """Hash the lowercased identifier so that intermediate tables need not store it in plain text."""
    return F.xxhash64(F.lower(column_name)).alias("instance")


def _extract_matches(kind: str | None, regex: str) -> Column:
    """Return the matches with their context, or null if there are none. Gap lengths are used to derive offsets."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(kind).cast("string").alias("kind"),
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_if_matched(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split("text", regex), lambda gaps: build_match_structs(values, gaps)),
        )

    return let(F.regexp_extract_all("text", F.lit(regex), 0), build_if_matched)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"))
        .when(
            kind == "card",
            F.length(digits).between(14, 19)
            & let(F.lpad(digits, 20, "0"), _passes_luhn),
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(F.length(value) >= MIN_CANDIDATE_CHARS)
    )


def _passes_luhn(twenty_digits: Column) -> Column:
    digits = [F.substring(twenty_digits, position + 1, 1) for position in range(20)]
    doubled = [F.translate(digit, "0123456789", "0246813579") for digit in digits[::2]]
    return (
        reduce(
            lambda total, digit: total + digit.cast("int"),
            doubled + digits[1::2],
            F.lit(0),
        )
        % 10
        == 0
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Build context patterns such as ``at _``, ``me at _`` and ``at _ today``. ``token: _`` marks an assignment."""
    left_words, right_words = (
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        for context in (before, after)
    )
    placeholder = F.when(before.rlike(r"""[:=][\s"']*$"""), ": _").otherwise(" _")
    unigram_pattern = F.concat(F.try_element_at(left_words, F.lit(-1)), placeholder)
    bigram_pattern = F.concat(
        F.try_element_at(left_words, F.lit(-2)), F.lit(" "), unigram_pattern
    )
    two_sided_pattern = F.concat(
        unigram_pattern, F.lit(" "), F.try_element_at(right_words, F.lit(1))
    )
    return F.array_compact(
        F.array(unigram_pattern, bigram_pattern, two_sided_pattern)
    ).alias("patterns")
