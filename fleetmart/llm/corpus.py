"""Corpus table readers and column expressions shared by several operators."""

import os
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from fleetmart.errors import ParameterError
from fleetmart.sources.parquet import table_path

TEXT_BYTES = "cast(coalesce(text, '') AS binary)"
_BYTES_PER_CHAR = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ParameterError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep one row per id, choosing the one whose text sorts last.

    When there are no duplicates, only the ids are shuffled.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = struct("*")
    ranked = docs.select(
        "doc_id", row.alias("row"), struct("text", to_json(row)).alias("rank")
    )
    return (
        ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def sample_texts(
    docs: DataFrame, candidates: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Collect a reproducible random sample of `doc_id` and full `text` for model fitting.

    `candidates` holds the `doc_id` and `size` of the eligible documents. The sample is capped at `max_texts`
    documents and `max_bytes` bytes in total.
    """
    sampled_ids = []
    for doc_id, size in (
        candidates.select("doc_id", "size").orderBy(xxhash64("doc_id")).take(max_texts)
    ):
        if size <= max_bytes:
            sampled_ids.append(str(doc_id))
            max_bytes -= size
    sampled_docs = docs.filter(f"doc_id IN ({', '.join(sampled_ids) or 'NULL'})")
    return (
        sampled_docs.select("doc_id", make_valid_utf8("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a float threshold to its intended decimal fraction, so that boundary comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ParameterError(
            f"a threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def to_fixed_width(text: str) -> str:
    """Return SQL that encodes text as UTF-32, which can be sliced in constant time instead of linear time."""
    return f"encode({text}, 'UTF-32')"


def character_count(encoded: str) -> str:
    return f"cast(length({encoded}) div {_BYTES_PER_CHAR} AS int)"


def fixed_width_substring(encoded: str, start: str | int, num_chars: str | int) -> str:
    """Return SQL for up to `num_chars` characters of a `to_fixed_width` value, from the 0-based position `start`."""
    return f"substring({encoded}, ({start}) * {_BYTES_PER_CHAR} + 1, ({num_chars}) * {_BYTES_PER_CHAR})"


def ngram_starts(encoded: str, n: int) -> str:
    """Return SQL for the 1-based byte position of each character n-gram in a `to_fixed_width` value.

    Text shorter than `n` characters counts as a single n-gram.
    """
    return f"sequence(1, greatest(length({encoded}) - {n * _BYTES_PER_CHAR - 1}, 1), {_BYTES_PER_CHAR})"


def ngram_at(encoded: str, start: str, n: int) -> str:
    """Return SQL for the n-gram at a position from `ngram_starts`."""
    return f"substring({encoded}, {start}, {n * _BYTES_PER_CHAR})"


def count_bounds_below(value: Column, bounds: Sequence[int]) -> Column:
    """Count the `bounds` less than `value` using binary search. `bounds` must be sorted in ascending order."""
    bounds_array = from_json(lit(str(list(bounds))), "array<bigint>")
    steps = array(
        *(lit(1 << power) for power in range(len(bounds).bit_length(), -1, -1))
    )

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)
