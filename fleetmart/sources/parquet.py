"""Read input tables stored as `<folder>/<table>.parquet` (a single file or a folder of part files)."""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetmart.errors import InputError
from fleetmart.functions.frames import project, union_all
from fleetmart.functions.text import quote
from fleetmart.sources.schema import TABLES

# Returns the raw DataFrame for a table name, e.g. `spark.table` or the `get` method of a dict of DataFrames.
TableReader = Callable[[str], DataFrame]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    try:
        return spark.read.schema(TABLES[name].ddl).parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputError(f"{name}.parquet is absent from {data_dir}") from error
        raise


def table_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a memoized reader that opens each table in `data_dir` on first access."""
    return cache(partial(read_table, spark, data_dir))


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table using a single Spark action."""
    combined = union_all(
        project(df, table_name=quote(name)) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        combined.groupBy("table_name").count().collect()
    )
