"""Column profiling for source tables: completeness, exact and approximate statistics, and frequent values.

Tables are unpivoted into (column number, value) cells and unioned, so that profiling all columns of all tables
takes one scan per table and one aggregation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    choose_by_index,
    project,
    create_small_df,
    union_all,
)
from fleetmart.functions.numbers import (
    approximate_distinct,
    approximate_quantiles,
    safe_divide,
)
from fleetmart.functions.text import quote
from fleetmart.operators.copies import deduplicate_with_counts
from fleetmart.operators.quantiles import exact_quantiles
from fleetmart.operators.ranking import top_n_per_group
from fleetmart.sources.parquet import TableReader
from fleetmart.sources.schema import DELIVERIES, SOURCES, TIME, Field

QUANTILES = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
TOP_VALUES = 5

_COLUMNS = [(table, field) for table in SOURCES.values() for field in table.fields]


def _cells(raw: TableReader, **expr_builders: Callable[[Field], str]) -> DataFrame:
    """Unpivot all sources to one row per cell, with its `column_no` and one column per expression builder."""
    variants: dict[str, list[tuple[str, ...]]] = {name: [] for name in SOURCES}
    for index, (table, field) in enumerate(_COLUMNS):
        variants[table.name].append(
            (str(index), *(build_expr(field) for build_expr in expr_builders.values()))
        )
    return union_all(
        raw(name).selectExpr(explode_variants(["column_no", *expr_builders], exprs))
        for name, exprs in variants.items()
    )


def _with_column_names(column_stats: DataFrame, how: str = "left") -> DataFrame:
    """Join column metadata to a result with a few rows per `column_no`. Columns of empty tables are kept by default."""
    catalog = create_small_df(
        column_stats.sparkSession,
        (
            {
                "column_no": index,
                "table_name": table.name,
                "column_name": field.name,
                "units": 10**field.scale,
            }
            for index, (table, field) in enumerate(_COLUMNS)
        ),
        "column_no int, table_name string, column_name string, units int",
    )
    return catalog.join(broadcast(column_stats), "column_no", how)


def value_counts(raw: TableReader) -> DataFrame:
    """Count the `occurrences` of each distinct value per column. Numbers are represented as unscaled integers."""

    def number_expr(field: Field) -> str:
        return (
            f"bigint({field.name} * {10**field.scale})"
            if field.is_number
            else "bigint(NULL)"
        )

    def time_expr(field: Field) -> str:
        return field.name if field.kind == TIME else f"CAST(NULL AS {TIME})"

    def text_expr(field: Field) -> str:
        return (
            "string(NULL)"
            if field.is_number or field.kind == TIME
            else f"string({field.name})"
        )

    counts = deduplicate_with_counts(
        _cells(raw, number=number_expr, time=time_expr, text=text_expr)
    )
    return add_columns(
        counts, is_null="number IS NULL AND time IS NULL AND text IS NULL"
    )


def _count_aggregates(distinct_count_column: str) -> dict[str, str]:
    return {
        "row_count": "sum(occurrences)",
        "null_count": "sum(if(is_null, occurrences, 0))",
        distinct_count_column: "count_if(NOT is_null)",
    }


def compute_exact_profile(raw: TableReader, value_counts_df: DataFrame) -> DataFrame:
    """Compute exact counts, min/max and interpolated quantiles per column from the materialized `value_counts`."""
    min_max_exprs = {
        f"{func}_{column}": f"{func}({column})"
        for column in ("number", "time", "text")
        for func in ("min", "max")
    }
    stats = aggregate(
        value_counts_df,
        ["column_no"],
        **_count_aggregates("unique_count"),
        **min_max_exprs,
    )
    column_quantiles = exact_quantiles(
        value_counts_df,
        "number",
        list(QUANTILES.values()),
        group="column_no",
        weight="occurrences",
    )
    quantiles_df = create_small_df(
        value_counts_df.sparkSession,
        (
            {
                "column_no": index,
                **dict(zip(QUANTILES, map(float, values), strict=True)),
            }
            for index, values in column_quantiles.items()
        ),
        f"column_no int, {', '.join(f'{name} double' for name in QUANTILES)}",
    )
    distinct_rows = union_all(
        project(raw(name).distinct(), table_name=quote(name)) for name in SOURCES
    )
    profile = (
        _with_column_names(stats)
        .join(broadcast(quantiles_df), "column_no", "left")
        .join(
            broadcast(deduplicate_with_counts(distinct_rows, "distinct_rows")),
            "table_name",
            "left",
        )
        .fillna(0, [*_count_aggregates("unique_count"), "distinct_rows"])
    )
    return profile.selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - distinct_rows AS duplicate_rows",
        "null_count",
        "unique_count",
        *(
            f"{name} / units AS {name}"
            for name in ("min_number", "max_number", *QUANTILES)
        ),
        *("min_time", "max_time", "min_text", "max_text"),
    )


def with_types_and_null_shares(profile: DataFrame) -> DataFrame:
    """Add each column's declared `data_type` and its `null_share` to a profile for display."""
    types = ", ".join(
        f"'{table.name}.{field.name}', '{field.sql_type}'" for table, field in _COLUMNS
    )
    data_type = f"map({types})[table_name || '.' || column_name]"
    return add_columns(
        profile, data_type=data_type, null_share=safe_divide("null_count", "row_count")
    )


def compute_approx_profile(raw: TableReader) -> DataFrame:
    """Compute exact row and null counts with approximate distinct counts and quantiles. Only sketches are shuffled."""
    cells = _cells(
        raw,
        digest=lambda field: f"nvl2({field.name}, xxhash64({field.name}), NULL)",
        number=lambda field: f"double({field.name if field.is_number else 'NULL'})",
    )
    counts = {
        "row_count": "count(*)",
        "null_count": "count(*) - count(digest)",
        "approx_unique_count": approximate_distinct("digest"),
    }
    stats = aggregate(
        cells,
        ["column_no"],
        **counts,
        quantiles=approximate_quantiles("number", QUANTILES.values()),
    )
    return project(
        _with_column_names(stats).fillna(0, list(counts)),
        "table_name",
        "column_name",
        *counts,
        **{name: f"quantiles[{index}]" for index, name in enumerate(QUANTILES)},
    )


def compute_content_digest(raw: TableReader) -> DataFrame:
    """Compute counts and total text length per column, for reconciling a copy against the sources."""
    counts = _count_aggregates("distinct_count")
    text_columns = ", ".join(
        str(index)
        for index, (_, field) in enumerate(_COLUMNS)
        if field.kind == "string"
    )
    text_length = (
        f"sum(length(text) * occurrences) FILTER (WHERE column_no IN ({text_columns}))"
    )
    stats = aggregate(
        value_counts(raw), ["column_no"], **counts, text_length=text_length
    )
    return (
        _with_column_names(stats)
        .fillna(0, list(counts))
        .select("table_name", "column_name", *counts, "text_length")
    )


def get_top_values(value_counts_df: DataFrame, limit: int = TOP_VALUES) -> DataFrame:
    """Return the most frequent non-null values of each column as text, given the output of `value_counts`."""
    scale = choose_by_index("column_no", (str(field.scale) for _, field in _COLUMNS))
    decimal_scales = sorted({field.scale for _, field in _COLUMNS} - {0})
    when_clauses = " ".join(
        f"WHEN {places} THEN string(number * 1E-{places}BD)"
        for places in decimal_scales
    )
    text_expr = f"coalesce(text, string(time), CASE {scale} {when_clauses} ELSE string(number) END)"
    formatted_df = project(
        value_counts_df.filter("NOT is_null"),
        "column_no",
        "occurrences",
        value_text=text_expr,
    )
    top_df = top_n_per_group(
        formatted_df,
        ["column_no"],
        [desc("occurrences"), "value_text"],
        limit,
        "rank_no",
    )
    return _with_column_names(top_df, "inner").selectExpr(
        "table_name",
        "column_name",
        "int(rank_no) AS rank_no",
        "value_text",
        "occurrences",
    )


def compute_completeness(raw: TableReader) -> DataFrame:
    """Compute the non-null rate of required values: per table, for delivered deliveries, and averaged over tables."""

    def compute_rate(df: DataFrame, columns: list[str], scope: str) -> DataFrame:
        non_null_count = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
        rate_expr = f"try_divide(CAST(sum({non_null_count}) AS DECIMAL(20,0)), count(*) * {len(columns)})"
        return aggregate(
            df, [], scope=quote(scope), rate=f"coalesce(round({rate_expr}, 6), 1)"
        )

    delivered = raw("deliveries").filter("delivery_status = 'delivered'")
    scope_rates = union_all(
        [
            *(
                compute_rate(raw(name), table.required, f"table.{name}")
                for name, table in SOURCES.items()
            ),
            compute_rate(delivered, DELIVERIES.optional, "group.delivered_required"),
        ]
    )
    exploded_df = add_columns(
        scope_rates,
        scope_name="explode(if(scope LIKE 'table.%', array(scope, 'overall'), array(scope)))",
    )
    return aggregate(
        exploded_df, ["scope_name"], completeness_rate="double(round(avg(rate), 6))"
    )
