"""Load a source folder that may be incomplete or malformed, and report its structural and parsing issues."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetmart.errors import InputError
from fleetmart.functions.cells import is_missing
from fleetmart.functions.frames import add_columns, project, create_small_df, union_all
from fleetmart.quality.findings import CRITICAL, ERROR, WARNING, as_findings
from fleetmart.session import map_concurrently
from fleetmart.sources import csv_folder, files
from fleetmart.sources.csv_records import (
    fault,
    faults_where,
    read_records,
    typed_records,
)
from fleetmart.sources.parquet import count_rows, table_path
from fleetmart.sources.period import observed_period
from fleetmart.sources.schema import CURRENCY_CODE, SOURCES, TIME, Field, Table
from fleetmart.sources.scratch import materialize

_NUMERIC_TYPES = ("tinyint", "integer", "decimal", "float", "double")


@dataclass(frozen=True)
class _LoadedSource:
    """A source table cast to its declared types, with a `faults` column if any value needed conversion.

    `found_columns` is None if the source is missing.
    """

    rows: DataFrame
    found_columns: list[str] | None = None
    mistyped_columns: Sequence[str] = ()
    is_csv: bool = False


def _read_parquet_source(spark: SparkSession, path: str, table: Table) -> _LoadedSource:
    """Read a Parquet source, casting numeric columns to their declared types. Incompatible columns become null."""
    stored_fields = {
        name: Field(name, sql_type)
        for name, sql_type in spark.read.parquet(path).dtypes
    }
    read_types = {}
    exprs = {}
    fault_conditions = {}
    mistyped_columns = []
    for field in table.fields:
        name, stored_field = field.name, stored_fields.get(field.name, field)
        read_types[name], exprs[name] = field.sql_type, name
        if stored_field.sql_type == field.sql_type or (
            stored_field.kind,
            field.kind,
        ) == ("timestamp", TIME):
            continue
        if field.is_number and stored_field.kind in _NUMERIC_TYPES:
            read_types[name], exprs[name] = (
                stored_field.sql_type,
                f"try_cast({name} AS {field.sql_type})",
            )
            if field.kind == "integer":
                exprs[name] = f"IF({exprs[name]} = {name}, {exprs[name]}, NULL)"
            fault_conditions[fault(name, "'unfitting_value'", name)] = (
                f"{name} IS NOT NULL AND {exprs[name]} IS NULL"
            )
        else:
            exprs[name] = f"CAST(NULL AS {field.sql_type})"
            mistyped_columns.append(name)
    df = spark.read.schema(
        ", ".join(f"{name} {sql_type}" for name, sql_type in read_types.items())
    ).parquet(path)
    if fault_conditions:
        exprs["faults"] = faults_where(fault_conditions)
    return _LoadedSource(project(df, **exprs), list(stored_fields), mistyped_columns)


def _read_csv_source(spark: SparkSession, path: str, table: Table) -> _LoadedSource:
    header, records = read_records(spark, path)
    return _LoadedSource(
        materialize(typed_records(records, header, table)), header, is_csv=True
    )


def _read_source(spark: SparkSession, data_dir: str, table: Table) -> _LoadedSource:
    if files.exists(spark, path := table_path(data_dir, table.name)):
        return _read_parquet_source(spark, path, table)
    if path := csv_folder.find_csv(spark, data_dir, table.name):
        return _read_csv_source(spark, path, table)
    return _LoadedSource(create_small_df(spark, [], table.ddl))


def _build_issue(
    issue_type: str,
    severity: str,
    table_name: str,
    column_name: str = "",
    affected_rows: int = 1,
) -> dict:
    details = {
        "table_name": table_name,
        "column_name": column_name,
        "affected_rows": affected_rows,
        "sample_ids": [],
    }
    return {
        "check_name": issue_type,
        "issue_type": issue_type,
        "severity": severity,
    } | details


class Intake:
    """The eight source tables of a Parquet or CSV folder. Missing tables are empty, and missing columns are null."""

    def __init__(self, spark: SparkSession, data_dir: str):
        if not files.exists(spark, data_dir):
            raise InputError(f"{data_dir} does not exist")
        self.spark = spark
        self.data_dir = data_dir
        loaded_sources = map_concurrently(
            spark, lambda table: _read_source(spark, data_dir, table), SOURCES.values()
        )
        self._sources = dict(zip(SOURCES, loaded_sources, strict=True))

    def typed(self, name: str) -> DataFrame:
        """Return a source's typed rows for loading into the warehouse."""
        return self._sources[name].rows.drop("faults")

    def raw(self, name: str) -> DataFrame:
        """Return a source's rows for validation, with CSV missing-value markers such as `NA` replaced by null."""
        string_cols = [
            field.name
            for field in SOURCES[name].fields
            if field.kind == "string" and self._sources[name].is_csv
        ]
        return self.typed(name).withColumns(
            {col: expr(f"IF({is_missing(col)}, NULL, {col})") for col in string_cols}
        )

    @cached_property
    def row_counts(self) -> dict[str, int]:
        return count_rows({name: self.raw(name) for name in SOURCES})

    @cached_property
    def parse_findings(self) -> DataFrame | None:
        """Findings for ragged records and failed type conversions, or None if nothing was converted."""
        findings = [
            as_findings(
                source.rows.selectExpr(SOURCES[name].id, "inline(faults)"),
                SOURCES[name],
                severity=ERROR,
            )
            for name, source in self._sources.items()
            if "faults" in source.rows.columns
        ]
        return (
            add_columns(union_all(findings), check_name="'dq_parse'")
            if findings
            else None
        )

    def structure_issues(self) -> Iterator[dict]:
        """Yield issues for missing or empty tables, missing, mistyped or unknown columns, and the CSV manifest."""
        for name, source in self._sources.items():
            if source.found_columns is None:
                yield _build_issue("missing_table", CRITICAL, name)
                continue
            expected_columns, row_count = SOURCES[name].columns, self.row_counts[name]
            if row_count == 0:
                yield _build_issue("empty_table", CRITICAL, name)
            for column in expected_columns:
                if column not in source.found_columns:
                    yield _build_issue(
                        "missing_column", CRITICAL, name, column, row_count
                    )
            for column in source.mistyped_columns:
                yield _build_issue(
                    "wrong_column_type", CRITICAL, name, column, row_count
                )
            if unknown_columns := [
                column
                for column in source.found_columns
                if column not in expected_columns
            ]:
                yield _build_issue(
                    "unknown_columns",
                    WARNING,
                    name,
                    ",".join(unknown_columns),
                    row_count,
                )
        if any(source.is_csv for source in self._sources.values()):
            yield from self._manifest_issues()

    def _manifest_issues(self) -> Iterator[dict]:
        try:
            manifest = csv_folder.read_manifest(self.spark, self.data_dir)
            observed_period(self.spark, self.data_dir)
        except InputError:
            yield _build_issue("invalid_metadata", ERROR, "metadata")
            return
        for name, row_count in self.row_counts.items():
            if (
                self._sources[name].found_columns is not None
                and manifest["row_counts"].get(name) != row_count
            ):
                yield _build_issue("metadata_row_count_mismatch", ERROR, name)
        parameters = manifest.get("parameters")
        if (
            not isinstance(parameters, dict)
            or parameters.get("currency_code") != CURRENCY_CODE
        ):
            yield _build_issue("unknown_currency", ERROR, "metadata", "currency_code")
