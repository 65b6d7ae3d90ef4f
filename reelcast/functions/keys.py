"""Join keys between the rating sources and the title catalogue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A catalogue key is "tt" plus the title number, zero-padded to at least seven digits.
TITLE_KEY_PREFIX = "tt"
TITLE_KEY_DIGITS = 7
TITLE_KEY_PATTERN = r"\Att[0-9]{7,}\z"


def title_key(number: Column) -> Column:
    """Format a title number as a catalogue key. Long numbers are not truncated, and nulls are preserved."""
    digits = number.cast("string")
    width = F.greatest(F.length(digits), F.lit(TITLE_KEY_DIGITS))
    return F.concat(F.lit(TITLE_KEY_PREFIX), F.lpad(digits, width, "0"))


def is_title_key(text: Column) -> Column:
    """Check whether the text matches the catalogue key format."""
    return text.rlike(TITLE_KEY_PATTERN)
