"""Single-pass aggregation of small arrays over a DataFrame, used by every model fit."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fleetmart.sources.scratch import materialize

Sums = dict[str, np.ndarray]


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _empty_batch(df: DataFrame) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([], to_arrow_schema(df.schema))


def sum_over_batches(
    df: DataFrame, statistic: Callable[[pa.RecordBatch], Sums]
) -> Sums:
    """Sum a statistic over all Arrow batches of a DataFrame.

    Each task computes partial sums, which a shuffle combines elementwise, so the driver collects one result
    regardless of the task count. `statistic` is also called on an empty batch to infer its output shapes.
    """
    return _aggregate_partial_sums(
        df, lambda batches: map(statistic, batches), statistic(_empty_batch(df))
    )


def _aggregate_partial_sums(
    df: DataFrame,
    compute_stats: Callable[[Iterable[pa.RecordBatch]], Iterable[Sums]],
    template: Sums,
) -> Sums:
    end_offsets = np.cumsum([np.size(value) for value in template.values()])
    size = int(end_offsets[-1])

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch_stats in compute_stats(batches):
            total += np.concatenate([np.ravel(value) for value in batch_stats.values()])
        yield pa.record_batch(
            {"slot": np.flatnonzero(total), "value": total[total != 0]}
        )

    indices, values = (
        df.mapInArrow(sum_partition, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    flat_sums = np.zeros(size)
    flat_sums[indices.to_numpy()] = values.to_numpy()
    parts = np.split(flat_sums, end_offsets[:-1])
    return {
        name: part.reshape(np.shape(value))
        for (name, value), part in zip(template.items(), parts, strict=True)
    }


@dataclass(frozen=True)
class StoredBatches:
    """A materialized table with one serialized Arrow batch per row, to avoid converting to Arrow on every pass."""

    table: DataFrame
    empty: pa.RecordBatch

    @classmethod
    def of(
        cls, df: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch]
    ) -> "StoredBatches":
        def serialize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(convert, batches):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink,
                    batch.schema,
                    options=pa.ipc.IpcWriteOptions(compression="zstd"),
                ) as out:
                    out.write_batch(batch)
                yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})

        return cls(
            materialize(df.mapInArrow(serialize_batches, "batch binary")),
            convert(_empty_batch(df)),
        )

    def total(self, statistic: Callable[[pa.RecordBatch], Sums]) -> Sums:
        """Sum a statistic over the converted batches, as `sum_over_batches` does for a DataFrame."""

        def compute_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[Sums]:
            for batch in batches:
                for serialized in batch["batch"]:
                    yield from map(statistic, pa.ipc.open_stream(serialized.as_py()))

        return _aggregate_partial_sums(self.table, compute_stats, statistic(self.empty))
