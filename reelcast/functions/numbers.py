"""Numeric parsing and missing-value handling. Operators always exchange missing values as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for a missing year or runtime in the title files.
MISSING_MARKER = "\\N"

# Eighteen digits always fit a 64-bit integer.
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]{1,18}(\.[0-9]+)? *\z"

# Relative differences within this tolerance are treated as floating-point noise.
RELATIVE_TOLERANCE = 1e-12


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and 1 to 18 ASCII digits as a long; return null for any other text."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_integer_strictly(text: Column, marker: str = MISSING_MARKER) -> Column:
    """Like :func:`parse_integer`, but text other than an integer or ``marker`` fails the job."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long")).when(
        text != marker, F.raise_error(F.format_string("not an integer: '%s'", text))
    )


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional fractional part as a double; return null for any other text."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``True`` or ``False`` case-insensitively; return null for any other text."""
    lowered = F.lower(text)
    return F.when(lowered == "true", True).when(lowered == "false", False)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that aggregates skip it instead of propagating it."""
    return F.when(~F.isnan(number), number)


def truncate(number: Column) -> Column:
    """Truncate a number of any magnitude toward zero. NaN becomes null."""
    return F.when(~F.isnan(number), number - number % 1)


def has_variance(number: Column) -> Column:
    """Return an aggregate that checks whether values differ by more than floating-point noise.

    Mathematically equal means can differ in their least significant bits depending on summation
    order. Dividing by the standard deviation of such a column would amplify that noise to unit scale.
    """
    min_value = F.min(number)
    max_value = F.max(number)
    return max_value - min_value > F.abs(max_value) * RELATIVE_TOLERANCE
