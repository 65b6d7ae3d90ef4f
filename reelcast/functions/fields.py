"""Split lines of a delimited file into fields.

Fields are returned as an array rather than a fixed struct, so jobs can distinguish missing or extra
fields from empty ones and profile files with an unknown column count.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in source files.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r',(?:"((?:[^"]++|"")*+)"?)?+([^,]*+)'


def split_csv(line: Column) -> Column:
    """Split a CSV line into an array of fields.

    Inside double quotes, commas are literal and a doubled quote is an escaped quote. An unclosed
    quote extends to the end of the line. Backslashes and whitespace have no special meaning.
    """
    # Lines never contain a newline, so it can safely mark the start of each field's quoted (Q) and plain (P) part.
    # Unlike a higher-order array function, these replacements support Spark codegen.
    marked = F.regexp_replace(F.concat(F.lit(","), line), _CSV_FIELD, "\nQ$1\nP$2")
    unquoted = F.regexp_replace(marked, r'\A\nQ|\nP([^\n]*+)|(")"', "$1$2")
    return F.when(line.contains('"'), F.split(unquoted, "\nQ")).otherwise(
        F.split(line, ",")
    )


def split_unquoted(line: Column, delimiter: str) -> Column:
    """Split a line on a literal, possibly multi-character delimiter, without quote handling."""
    return F.split(line, re.escape(delimiter))


def null_if_blank(field: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null, leaving other values unchanged."""
    return F.when(~field.isin(*NULL_MARKERS), field)
