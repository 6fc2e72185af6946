"""Deduplication operators: drop duplicate rows, collapse them into counts, and explode counts back into rows."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns
from fleetmart.functions.text import fingerprint
from fleetmart.operators.prefilter import IdSet
from fleetmart.sources.schema import Table
from fleetmart.sources.scratch import materialize

EXPLODE_CHUNK_ROWS = 100_000


def _is_complete(table: Table) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in table.required)


def filter_complete_rows(raw: DataFrame, table: Table) -> DataFrame:
    return raw.filter(_is_complete(table))


def loaded_rows(raw: DataFrame, table: Table, **derived: str) -> DataFrame:
    """Validate and deduplicate rows to satisfy the table's primary key and NOT NULL constraints.

    Rows with a null in a required column are dropped and exact duplicates are collapsed. An id that still has
    conflicting versions is dropped entirely, since there is no way to tell which version is correct.

    This is a single aggregation, so a hot key is reduced to one row per task before the shuffle.
    Versions are compared by fingerprint, so only the columns used downstream are shuffled.
    String columns force a sort-based aggregation; use `derived` expressions to reduce them to flags or numbers first.
    """
    deduplicated = aggregate(
        add_columns(
            filter_complete_rows(raw, table), version=fingerprint(table.columns)
        ),
        [table.id],
        **{column: f"max({column})" for column in table.columns[1:]},
        **{name: f"max({expr})" for name, expr in derived.items()},
        unambiguous="min(version) = max(version)",
    )
    return deduplicated.filter("unambiguous").drop("unambiguous")


def loaded_in_place(raw: DataFrame, table: Table, **derived: str) -> DataFrame:
    """Return the same rows as `loaded_rows`, optimized for callers that need every column.

    Ids with duplicate or incomplete rows are identified and resolved eagerly. All other rows are read directly
    from the source without a shuffle, and column pruning still applies to them.
    """
    raw = raw.filter(f"{table.id} IS NOT NULL").select(*table.columns)
    # Incomplete rows have weight 2, so a single sum detects both duplicate and incomplete rows.
    id_weights = aggregate(
        raw, [table.id], weight=f"sum(if({_is_complete(table)}, 1, 2))"
    )
    flagged_rows, clean_rows = IdSet(
        id_weights.filter("weight > 1").drop("weight")
    ).split(raw)
    return add_columns(
        clean_rows.unionByName(materialize(loaded_rows(flagged_rows, table))), **derived
    )


def deduplicate_with_counts(df: DataFrame, count_col: str = "occurrences") -> DataFrame:
    """Return the distinct rows, with their occurrence counts in `count_col`."""
    return aggregate(df, df.columns, **{count_col: "count(*)"})


def explode_duplicates(
    df: DataFrame, count_col: str = "occurrences", chunk_rows: int = EXPLODE_CHUNK_ROWS
) -> DataFrame:
    """Repeat each row by its `count_col` value, which must be at least 1.

    Only rows with a count above `chunk_rows` are split into chunks and repartitioned across tasks.
    """
    chunks = add_columns(
        df.filter(f"{count_col} > {chunk_rows}"),
        done=f"explode(sequence(0L, {count_col} - 1, {chunk_rows}L))",
    )
    # Set the partition count explicitly: the rows are tiny before exploding, so AQE would coalesce them into one task.
    repartitioned = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *chunks.columns
    )
    all_chunks = add_columns(
        df.filter(f"{count_col} <= {chunk_rows}"), done="0L"
    ).union(repartitioned)
    exploded = add_columns(
        all_chunks,
        copy=f"explode(sequence(1L, least({count_col} - done, {chunk_rows}L)))",
    )
    return exploded.drop(count_col, "done", "copy")
