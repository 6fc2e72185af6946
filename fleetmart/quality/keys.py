"""Uniqueness checks for primary and business keys, and referential integrity checks for foreign keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    choose_by_index,
    project,
    union_all,
)
from fleetmart.functions.text import quote
from fleetmart.operators.copies import deduplicate_with_counts
from fleetmart.operators.joins import lookup_join
from fleetmart.quality.findings import (
    CRITICAL,
    ERROR,
    as_findings,
    select_check_columns,
    aggregate_findings,
)
from fleetmart.sources.parquet import TableReader
from fleetmart.sources.schema import SOURCES, Table
from fleetmart.sources.scratch import materialize

# Duplicate ids are critical once they make up this share of a table.
CRITICAL_DUPLICATE_SHARE = "0.05"
_IS_CRITICAL_DUPLICATE = f"issue_type = 'duplicate_primary_key' AND affected_rows >= {CRITICAL_DUPLICATE_SHARE} * table_rows"

BUSINESS_KEYS = [
    (table, key) for table in SOURCES.values() for key in table.business_keys
]
FOREIGN_KEYS = [
    (table, field) for table in SOURCES.values() for field in table.foreign_keys
]
_FK_JOIN_KEYS = ["link_no", "key_value"]


def _count_ids(raw: TableReader) -> DataFrame:
    """Count the occurrences of each id, including null, per table, using a single shuffle for all tables."""
    indexed_tables = enumerate(SOURCES.values())
    return deduplicate_with_counts(
        union_all(
            project(raw(t.name), table_no=str(i), record_id=t.id)
            for i, t in indexed_tables
        )
    )


def summarize_id_violations(raw: TableReader) -> DataFrame:
    """Summarize null, non-positive and duplicate ids. The same per-id counts also provide the table row counts."""
    conditions = {
        "missing_primary_key": "record_id IS NULL",
        "non_positive_primary_key": "record_id <= 0",
        "duplicate_primary_key": "record_id IS NOT NULL AND occurrences > 1",
        "any": "true",
    }
    issue_types = ", ".join(
        f"IF({condition}, {quote(name)}, NULL)"
        for name, condition in conditions.items()
    )
    labelled_df = add_columns(
        _count_ids(raw), issue_type=f"explode(array({issue_types}))"
    ).filter("issue_type IS NOT NULL")
    masked_df = labelled_df.withColumn(
        "record_id", expr("IF(issue_type = 'any', NULL, record_id)")
    )
    summary = aggregate_findings(masked_df, "table_no", "issue_type")
    return project(
        add_columns(
            summary, table_rows="max(affected_rows) OVER (PARTITION BY table_no)"
        ).filter("issue_type <> 'any'"),
        f"{choose_by_index('table_no', map(quote, SOURCES))} AS table_name",
        "issue_type",
        f"IF(issue_type = 'missing_primary_key' OR {_IS_CRITICAL_DUPLICATE}, '{CRITICAL}', '{ERROR}') AS severity",
        *("affected_rows", "sample_ids"),
    )


def duplicate_ids(raw: TableReader) -> DataFrame:
    """Return one finding per duplicate id in a table, with `occurrences` counting every row that has the id."""
    return add_columns(
        _count_ids(raw).filter("record_id IS NOT NULL AND occurrences > 1"),
        check_name="'dq_primary_key'",
        table_name=choose_by_index("table_no", map(quote, SOURCES)),
        column_name=choose_by_index(
            "table_no", (quote(table.id) for table in SOURCES.values())
        ),
        issue_type="'duplicate_primary_key'",
        severity=quote(ERROR),
    )


def escalate_duplicate_ids(summary: DataFrame, raw: TableReader) -> DataFrame:
    """Escalate aggregated duplicate id findings to critical when they affect a large share of their table."""
    all_rows = union_all(project(raw(name), table_name=quote(name)) for name in SOURCES)
    row_counts = broadcast(aggregate(all_rows, ["table_name"], table_rows="count(*)"))
    severity = expr(f"if({_IS_CRITICAL_DUPLICATE}, {quote(CRITICAL)}, severity)")
    return (
        summary.join(row_counts, "table_name", "left")
        .withColumn("severity", severity)
        .select(*summary.columns)
    )


def _find_duplicate_key_rows(
    df: DataFrame, table: Table, key_columns: Sequence[str]
) -> DataFrame:
    duplicate_keys = (
        deduplicate_with_counts(df.select(*key_columns).dropna())
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    duplicates_df = add_columns(
        lookup_join(
            select_check_columns(df, table.id, *key_columns),
            duplicate_keys,
            key_columns,
        ),
        key_value=f"array({', '.join(f'string({column})' for column in key_columns)})",
    )
    labels = {
        "check_name": "dq_business_key",
        "column_name": ",".join(key_columns),
        "issue_type": "duplicate_business_key",
    }
    return as_findings(duplicates_df, table, **labels, severity=ERROR).drop(
        table.id, *key_columns
    )


def duplicate_business_keys(raw: TableReader) -> DataFrame:
    """Return one finding per row with a duplicate business key (`key_value`). Keys containing nulls are ignored."""
    return union_all(
        _find_duplicate_key_rows(raw(table.name), table, key)
        for table, key in BUSINESS_KEYS
    )


def _unpivot_foreign_keys(raw: TableReader) -> DataFrame:
    """Unpivot non-null foreign keys into `key_value`, with their index in `FOREIGN_KEYS` as `link_no`."""
    fks_by_table: dict[Table, list[tuple[str, str]]] = {}
    for index, (table, field) in enumerate(FOREIGN_KEYS):
        fks_by_table.setdefault(table, []).append((str(index), field.name))
    references = union_all(
        select_check_columns(
            raw(table.name),
            f"{table.id} AS record_id",
            explode_variants(_FK_JOIN_KEYS, table_fks),
        )
        for table, table_fks in fks_by_table.items()
    )
    return references.filter("key_value IS NOT NULL")


def orphans(raw: TableReader) -> DataFrame:
    """Return one finding per non-null foreign key with no matching id in the raw parent table.

    A single aggregation finds the unmatched values of all seven foreign keys. If there are few, as expected, the
    join back to the referencing rows needs no shuffle.
    """
    references = _unpivot_foreign_keys(raw)
    parent_keys = (
        project(
            raw(field.parent),
            link_no=str(index),
            key_value=SOURCES[field.parent].id,
            is_parent="true",
        )
        for index, (_, field) in enumerate(FOREIGN_KEYS)
    )
    parent_counts = aggregate(
        union_all([references, *parent_keys]), _FK_JOIN_KEYS, parents="count(is_parent)"
    )
    return add_columns(
        references.join(
            materialize(parent_counts.filter("parents = 0").drop("parents")),
            _FK_JOIN_KEYS,
        ),
        check_name="'dq_foreign_key'",
        table_name=choose_by_index(
            "link_no", (quote(table.name) for table, _ in FOREIGN_KEYS)
        ),
        column_name=choose_by_index(
            "link_no", (quote(field.name) for _, field in FOREIGN_KEYS)
        ),
        issue_type="'orphan_foreign_key'",
        severity=quote(ERROR),
        occurrences="1L",
    )


def aggregate_key_findings(
    findings: DataFrame, distinct_count_column: str
) -> DataFrame:
    """Aggregate key findings per table and column, counting distinct key values in `distinct_count_column`."""
    keys = ["table_name", "column_name"]
    findings = materialize(
        findings.select(*keys, "key_value", "record_id", "occurrences")
    )
    distinct_counts = aggregate(
        findings, keys, **{distinct_count_column: "count(DISTINCT key_value)"}
    )
    return distinct_counts.join(aggregate_findings(findings, *keys), keys)
