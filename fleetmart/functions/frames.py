"""Helpers for building DataFrames from named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmart.functions.text import quote


def alias_exprs(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def project(df: DataFrame, /, *columns: str, **exprs: str) -> DataFrame:
    """Select columns followed by named expressions. An expression may reference earlier aliases."""
    return df.selectExpr(*columns, *alias_exprs(exprs))


def add_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Append named expressions as new columns."""
    return project(df, "*", **exprs)


def aggregate(df: DataFrame, keys: Sequence[str], /, **exprs: str) -> DataFrame:
    """Group by `keys` and compute named aggregates. Returns exactly one row if there are no keys."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_exprs(exprs)))


def explode_variants(columns: Sequence[str], variants: Iterable[Sequence[str]]) -> str:
    """Build an expression that explodes each row into one row per variant, avoiding a union's repeated scans."""
    structs = ", ".join(
        f"struct({', '.join(alias_exprs(dict(zip(columns, variant, strict=True))))})"
        for variant in variants
    )
    return f"inline(array({structs}))"


def choose_by_index(index: str, choices: Iterable[str]) -> str:
    """Look up a choice by zero-based index, so a small integer can be shuffled instead of its labels."""
    return f"array({', '.join(choices)})[{index}]"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {quote(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quote(otherwise)} END"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few records. Missing keys become nulls; keys outside the schema are ignored."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
