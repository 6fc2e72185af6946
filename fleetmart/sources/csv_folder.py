"""Read and write the eight source tables as `<folder>/<table>.csv` (a file or folder), with a JSON manifest."""

import json
import posixpath
import re
from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fleetmart.errors import InputError
from fleetmart.session import run_concurrently
from fleetmart.sources import files
from fleetmart.sources.csv_records import read_records, typed_records
from fleetmart.sources.parquet import TableReader, table_path
from fleetmart.sources.reports import write_csv
from fleetmart.sources.schema import CURRENCY_CODE, SOURCES
from fleetmart.sources.scratch import store
from fleetmart.sources.versions import VersionedFolder

MANIFEST_NAME = "metadata.json"
# Alternative table names that data providers use in file names and manifests.
ALIASES = {"orders": "freight_orders"}
_MALFORMED_RECORD_MARKER = "has a malformed record: "


def find_csv(spark: SparkSession, folder: str, name: str) -> str | None:
    candidates = [name, *(alias for alias, table in ALIASES.items() if table == name)]
    return next(
        (
            path
            for candidate in candidates
            if files.exists(spark, path := f"{folder}/{candidate}.csv")
        ),
        None,
    )


def is_csv_folder(spark: SparkSession, folder: str) -> bool:
    return any(find_csv(spark, folder, name) for name in SOURCES)


def find_manifest(spark: SparkSession, folder: str) -> str | None:
    """Return the manifest path, if any, checking `folder` first and then a sibling `metadata` folder."""
    search_dirs = (
        folder,
        posixpath.join(posixpath.dirname(folder.rstrip("/")), "metadata"),
    )
    return next(
        (
            path
            for directory in search_dirs
            if files.exists(spark, path := f"{directory}/{MANIFEST_NAME}")
        ),
        None,
    )


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read the manifest and resolve aliases in `row_counts` to canonical table names."""
    path = find_manifest(spark, folder)
    if path is None:
        raise InputError(
            f"no {MANIFEST_NAME} in {folder} or in a metadata folder beside it"
        )
    try:
        manifest = files.read_json(spark, path)
    except (json.JSONDecodeError, UnicodeDecodeError) as error:
        raise InputError(f"{path} is not JSON: {error}") from error
    if not isinstance(manifest, dict) or not isinstance(
        manifest.get("row_counts"), dict
    ):
        raise InputError(f"{path} holds no row_counts object")
    return manifest | {
        "row_counts": {
            ALIASES.get(name, name): count
            for name, count in manifest["row_counts"].items()
        }
    }


def read_csv_table(
    spark: SparkSession, folder: str, name: str, multiline: bool = True
) -> DataFrame:
    """Read a CSV table with its declared schema, using the same parsing rules as the quality checks.

    Records are validated lazily: a malformed record fails the Spark action that reads it.
    """
    path = find_csv(spark, folder, name)
    table = SOURCES[name]
    if path is None:
        raise InputError(f"{name}.csv is absent from {folder}")
    header, records = read_records(spark, path, multiline)
    if missing_columns := [column for column in table.columns if column not in header]:
        raise InputError(f"the header of {name}.csv lacks {', '.join(missing_columns)}")
    validated_id_expr = f"IF(size(faults) = 0, {table.id}, raise_error('{_MALFORMED_RECORD_MARKER}' || to_json(faults[0]))) AS {table.id}"
    return typed_records(records, header, table).selectExpr(
        validated_id_expr, *table.columns[1:]
    )


def _write_and_check_row_count(
    rows: DataFrame, name: str, path: str, expected_rows: Mapping[str, int]
) -> None:
    try:
        actual_rows = store(rows, path).count()
    except (Py4JJavaError, PySparkException) as error:
        if error_match := re.search(_MALFORMED_RECORD_MARKER + r"\{.*\}", str(error)):
            raise InputError(f"{name}.csv {error_match[0]}") from error
        raise
    if actual_rows != expected_rows.get(name):
        raise InputError(
            f"{name}.csv has {actual_rows} rows, but its manifest says {expected_rows.get(name)}"
        )


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    multiline: bool = True,
    force: bool = False,
) -> str:
    """Convert all eight CSV tables to typed Parquet in one atomic commit and return the new version's path."""
    output = VersionedFolder(spark, target).require_unused(force)
    manifest = read_manifest(spark, folder)
    tables = run_concurrently(
        spark,
        {
            name: partial(read_csv_table, spark, folder, name, multiline)
            for name in SOURCES
        },
    )
    with output.new_version("load") as version:
        write_and_check = partial(
            _write_and_check_row_count, expected_rows=manifest["row_counts"]
        )
        actions = {
            name: partial(write_and_check, df, name, table_path(version.path, name))
            for name, df in tables.items()
        }
        run_concurrently(spark, actions)
        files.write_json(spark, f"{version.path}/{MANIFEST_NAME}", manifest)
    return version.path


def write_csv_folder(spark: SparkSession, raw: TableReader, folder: str) -> None:
    """Write the eight source tables and their manifest to a new folder, in a format that round-trips losslessly."""

    def write_and_count(name: str) -> int:
        write_csv(raw(name), f"{folder}/{name}.csv")
        return raw(name).count()

    row_counts = run_concurrently(
        spark, {name: partial(write_and_count, name) for name in SOURCES}
    )
    manifest = {
        "row_counts": row_counts,
        "parameters": {"currency_code": CURRENCY_CODE},
    }
    files.write_json(spark, f"{folder}/{MANIFEST_NAME}", manifest)
