"""CSV and JSON Lines report writers. Executors write each table as a folder of part files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from fleetmart.session import run_concurrently

# RFC 4180 with whitespace preserved. An unquoted empty field is null, and `""` is an empty string.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new CSV table, serializing array, map and struct columns as JSON strings."""
    nested_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    rows.withColumns({name: to_json(name) for name in nested_columns}).write.options(
        **CSV_DIALECT
    ).csv(path)


def write_csv_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write the tables concurrently, each to `<folder>/<name>.csv`."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        {
            name: partial(write_csv, df, f"{folder}/{name}.csv")
            for name, df in tables.items()
        },
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write a new JSON Lines table, including null fields."""
    rows.write.json(path, ignoreNullFields=False)
