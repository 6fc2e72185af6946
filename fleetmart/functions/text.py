"""SQL string literals, string predicates and row fingerprints."""

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"


def quote(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_all(values: Iterable[str]) -> str:
    return ", ".join(map(quote, values))


def is_one_of(value: str, choices: Iterable[str]) -> str:
    return f"{value} IN ({quote_all(choices)})"


def matches_fully(value: str, pattern: str) -> str:
    """Check whether the entire string matches a Java regular expression."""
    return f"{value} RLIKE " + quote(rf"\A(?:{pattern})\z")


def is_blank(value: str) -> str:
    """Check whether a string is empty or contains only Unicode whitespace, including non-breaking spaces.

    Cheap comparisons skip the regex when the first character is outside the ranges that contain whitespace.
    """
    may_be_blank = rf"{value} < '!' OR {value} >= '\u0085' AND {value} < '\u00a1' OR {value} >= '\u1680'"
    return f"(({may_be_blank}) AND {matches_fully(value, _WHITESPACE_PATTERN)})"


def fingerprint(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash to distinguish rows with the same ID without shuffling long strings.

    xxhash64 skips nulls, so each column's null flag is hashed too; otherwise moving a value to an
    adjacent null column would produce the same hash.
    """
    return (
        "xxhash64("
        + ", ".join(f"{column}, {column} IS NULL" for column in columns)
        + ")"
    )
