"""Strict CSV parsing expressions that split lines and validate and cast cells. They never raise on bad input."""

from fleetmart.functions.text import is_one_of, matches_fully, quote
from fleetmart.sources.schema import TIME, Field, Table

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of line length.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERN = r"[+-]?([0-9]++)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIME_OF_DAY = _TIME_PATTERN + "Z"
_PRECISE_TIME_OF_DAY = _TIME_PATTERN + r"(?:\.[0-9]{1,6})?Z"
_LINE_PATTERN = f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"

# Common formats for each type. These match only valid values; 29 February falls back to full validation.
_FAST_PATH_DATE_PATTERN = r"[1-9][0-9]{3}-(?:(?!02-29|02-30)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|30)|(?:0[13578]|1[02])-31)"
_FAST_PATH_PATTERNS = {
    "string": _CELL_PATTERN,
    "integer": "[0-9]++",
    "decimal": r"[0-9]++(?:\.[0-9]++)?",
    "boolean": "[Tt]rue|[Ff]alse",
    "date": _FAST_PATH_DATE_PATTERN,
    TIME: _FAST_PATH_DATE_PATTERN + _TIME_OF_DAY,
}


def is_fast_path_record(table: Table, line: str) -> str:
    """Check with one regex that a line has the table's columns in order, each empty or in a common valid format."""
    return matches_fully(
        line,
        ",".join(f"(?:{_FAST_PATH_PATTERNS[field.kind]})?" for field in table.fields),
    )


def count_cells(line: str) -> str:
    """Count the cells that `split_cells` would return, without building the array."""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN octet_length({line}) - octet_length(replace({line}, ',')) + 1
             WHEN {matches_fully(line, _LINE_PATTERN)} THEN regexp_count(',' || {line}, {quote(f",{_CELL_PATTERN}")})
             ELSE 0 END"""


def split_raw_cells(line: str) -> str:
    """Split a line into cells per RFC 4180, preserving quotes. Malformed quoting yields an empty array."""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
             WHEN {matches_fully(line, _LINE_PATTERN)} THEN regexp_extract_all(',' || {line}, {quote(f",({_CELL_PATTERN})")}, 1)
             ELSE array() END"""


def unquote_cell(cell: str) -> str:
    return f"""if(startswith({cell}, '"'), replace(substr({cell}, 2, length({cell}) - 2), '""', '"'), {cell})"""


def split_cells(line: str) -> str:
    """Split a line into unquoted cells."""
    unquoted_cells = (
        f"transform({split_raw_cells(line)}, cell -> {unquote_cell('cell')})"
    )
    return f"""if(contains({line}, '"'), {unquoted_cells}, split({line}, ',', -1))"""


def is_missing(cell: str) -> str:
    return f"({cell} IS NULL OR {is_one_of(cell, MISSING_TOKENS)})"


def _is_whole_number(number: str) -> str:
    """Check that no fractional part remains after applying the exponent. Works on the string to avoid overflow."""
    integer_part, fraction, exponent = (
        f"regexp_extract({number}, {quote(_NUMBER_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    last_nonzero_pos = f"length(trim(TRAILING '0' FROM {integer_part} || {fraction}))"
    return f"{last_nonzero_pos} <= greatest(0, length({integer_part}) + coalesce(try_cast({exponent} AS DOUBLE), 0))"


def has_valid_format(kind: str, cell: str, microseconds: bool = False) -> str:
    """Check that a cell has a valid format for the given type. Size and range are not validated."""
    is_valid_date = f"try_cast(left({cell}, 10) AS DATE) IS NOT NULL"
    time_pattern = _PRECISE_TIME_OF_DAY if microseconds else _TIME_OF_DAY
    format_checks = {
        "string": "true",
        "decimal": matches_fully(cell, _NUMBER_PATTERN),
        "integer": f"{matches_fully(cell, '[+-]?[0-9]++')} OR {matches_fully(cell, _NUMBER_PATTERN)} AND {_is_whole_number(cell)}",
        "boolean": matches_fully(cell, "(?i)true|false|1|0"),
        "date": f"{matches_fully(cell, _DATE_PATTERN)} AND {is_valid_date}",
        TIME: f"{matches_fully(cell, _DATE_PATTERN + time_pattern)} AND {is_valid_date}",
    }
    return f"({format_checks[kind]})"


def is_unparsable(kind: str, cell: str) -> str:
    return f"(NOT {is_missing(cell)} AND NOT {has_valid_format(kind, cell)})"


def cast_cell(field: Field, cell: str) -> str:
    """Cast a validated cell to its column's type, or null if missing or on overflow. Decimals round half up."""
    if field.is_number:
        # Cast to double first to screen out extreme exponents, which exact decimal arithmetic would try to expand.
        magnitude = f"abs(try_cast({cell} AS DOUBLE))"
        bounded_value = f"CASE WHEN {magnitude} = 0 THEN '0' WHEN {magnitude} < 1e20 THEN {cell} END"
        value = f"try_cast({bounded_value} AS DECIMAL(38,{field.scale}))"
    else:
        normalized_cell = (
            f"trim(TRAILING 'Z' FROM {cell})" if field.kind == TIME else cell
        )
        value = f"CASE WHEN NOT {is_missing(cell)} THEN {normalized_cell} END"
    return f"try_cast({value} AS {field.sql_type})"


def try_parse_cell(field: Field, cell: str, microseconds: bool = False) -> str:
    """Parse a cell as its column's type, returning null if it is missing, overflows or is unparsable."""
    return f"CASE WHEN {has_valid_format(field.kind, cell, microseconds)} THEN {cast_cell(field, cell)} END"
