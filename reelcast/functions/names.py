"""Quote and deduplicate column and table names that come from data or callers."""

from collections.abc import Iterable
from itertools import chain, count

# Column metadata key for the column's original name in the source files.
DELIVERED_NAME = "delivered_name"


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so that dots and other punctuation are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Make names unique by adding a numeric suffix to empty, duplicate or reserved ones (case-insensitive)."""
    seen = {name.lower() for name in reserved_names} | {""}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names
