"""Exact substring deduplication by merging the Burrows-Wheeler transforms (BWTs) of corpus shards.

A corpus-wide BWT cannot be merged in bounded memory, so suffixes are first partitioned to co-locate identical
windows (substrings of the minimum length). A window's anchor is its minimizer: the smallest hash among its seeds,
which are shorter substrings. Consecutive windows with the same anchor form a fragment. Then:

- Fragments with a unique anchor contain no repeats and are skipped.
- Identical fragments are deduplicated to the earliest one, however many copies there are.
- If an anchor still has multiple distinct fragments, they are bucketed by anchor and sharded by document. Each
  shard is transformed independently, and each bucket's BWTs are merged to find its repeats.
- A hot anchor, with too many fragments for one bucket, has its fragments split again using longer seeds. The final
  pass uses whole windows as seeds, so no hot anchors remain.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmart.errors import ParameterError
from fleetmart.functions.frames import aggregate, add_columns, project, union_all
from fleetmart.llm import bwt
from fleetmart.llm.arrays import (
    RollingHash,
    to_list_array,
    flatten_bytes,
    run_offsets,
    run_start_mask,
    chunk_texts,
)
from fleetmart.llm.corpus import TEXT_BYTES, deduplicate_by_doc_id
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import Materializer, materialize, workspace

SEED_LENGTH_RATIOS = (0.4, 0.8, 1.0)
WINDOWS_PER_PIECE = 1 << 18
MAX_FRAGMENTS_PER_ANCHOR = 1024
BUCKET_BYTES = 1 << 18
SHARDS = 4

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_FRAGMENT_SCHEMA = "anchor bigint, digest bigint, doc_id bigint, origin bigint, start bigint, windows bigint"
_TRANSFORM_SCHEMA = (
    "bucket bigint, symbols binary, heads array<bigint>, "
    "doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>"
)
_WINDOW_RUN_SCHEMA = "doc_id bigint, start bigint, windows bigint"


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_fragments(
    pieces: pa.RecordBatch, length: int, seed: int
) -> pa.RecordBatch:
    content, offsets = flatten_bytes(pieces["content"])
    rolling_hash = RollingHash(content)
    seed_hashes = rolling_hash.windows(seed)
    minimizers = _sliding_minima(
        seed_hashes & ~_POSITION_MASK | np.arange(len(seed_hashes), dtype=np.uint64),
        length - seed + 1,
    )
    is_start = np.append(run_start_mask(minimizers), True)
    is_start[offsets[:-1]] = is_start[offsets[1:] - length + 1] = True
    bounds = np.flatnonzero(is_start)
    piece_idx = offsets.searchsorted(bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] + length <= offsets[piece_idx + 1]
    starts = bounds[:-1][in_bounds]
    window_counts = np.diff(bounds)[in_bounds]
    piece_idx = piece_idx[in_bounds]
    origins = pieces["origin"].to_numpy()[piece_idx]
    return pa.record_batch(
        {
            "anchor": seed_hashes[minimizers[starts] & _POSITION_MASK].view(np.int64),
            "digest": rolling_hash.spans(
                starts, starts + window_counts + length - 1
            ).view(np.int64),
            "doc_id": pieces["doc_id"].to_numpy()[piece_idx],
            "origin": origins,
            "start": origins + starts - offsets[piece_idx],
            "windows": window_counts,
        }
    )


def _extract_fragment_batches(
    length: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract fragments from document pieces. Each piece starts at offset `origin` and holds at least one window."""
    for batch in batches:
        for chunk in chunk_texts(batch["content"]):
            yield _extract_fragments(batch[chunk], length, seed)


def _transform_shard(fragments: pa.Table) -> pa.Table:
    content, offsets = flatten_bytes(fragments["content"].combine_chunks())
    shard_bwt = bwt.transform(content, offsets)
    array_columns = {
        "heads": shard_bwt.heads,
        "doc_ids": fragments["doc_id"].to_numpy(),
        "starts": fragments["origin"].to_numpy(),
        "lengths": np.diff(offsets),
    }
    array_columns = {
        name: to_list_array([0, len(values)], values)
        for name, values in array_columns.items()
    }
    return pa.table(
        {
            "bucket": fragments["bucket"][:1],
            "symbols": [shard_bwt.symbols.tobytes()],
            **array_columns,
        }
    )


def _merge_bucket(shards: pa.Table, length: int) -> pa.Table:
    """Merge a bucket's BWTs and return runs of duplicate windows, excluding the earliest window in each interval."""
    doc_ids, origins, lengths = (
        shards[name].combine_chunks().flatten().to_numpy()
        for name in ("doc_ids", "starts", "lengths")
    )
    transforms = [
        bwt.BurrowsWheelerTransform(
            np.frombuffer(symbols.as_py(), np.uint8), heads.values.to_numpy()
        )
        for symbols, heads in zip(shards["symbols"], shards["heads"])
    ]
    intervals, fragments, offsets = bwt.find_repeated_intervals(
        transforms, lengths, length
    )

    # Fragments never share a window, so fragment rank and offset combine into a single sort key in corpus order.
    corpus_order = np.lexsort((origins, doc_ids))
    stride = lengths.max() + 1
    positions = corpus_order.argsort()[fragments] * stride + offsets
    bounds = run_offsets(intervals)
    duplicates = np.sort(
        positions[
            positions
            > np.repeat(np.minimum.reduceat(positions, bounds[:-1]), np.diff(bounds))
        ]
    )
    run_bounds = run_offsets(duplicates - np.arange(len(duplicates)))
    rank, offset = np.divmod(duplicates[run_bounds[:-1]], stride)
    fragment_idx = corpus_order[rank]
    return pa.table(
        {
            "doc_id": doc_ids[fragment_idx],
            "start": origins[fragment_idx] + offset,
            "windows": np.diff(run_bounds),
        }
    )


def _merge_transforms(fragments: DataFrame, total_bytes: int, length: int) -> DataFrame:
    num_buckets = total_bytes // BUCKET_BYTES + int(
        fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed = add_columns(
        fragments,
        bucket=f"pmod(xxhash64(anchor), {num_buckets})",
        shard=f"pmod(hash(doc_id), {SHARDS})",
    )
    transforms = bucketed.groupBy("bucket", "shard").applyInArrow(
        _transform_shard, _TRANSFORM_SCHEMA
    )
    return transforms.groupBy("bucket").applyInArrow(
        lambda shards: _merge_bucket(shards, length), _WINDOW_RUN_SCHEMA
    )


def _filter_shared_anchors(fragments: DataFrame, checkpoint: Materializer) -> DataFrame:
    with workspace(fragments.sparkSession) as temp_checkpoint:
        fragments = temp_checkpoint(fragments)
        shared_anchors = temp_checkpoint(
            fragments.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        return checkpoint(fragments.join(shared_anchors, "anchor", "left_semi"))


def _with_content(fragments: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """Slice each fragment's content from its source piece and return it as a new piece."""
    fragments_by_piece = aggregate(
        fragments,
        ["doc_id", "origin"],
        cuts="collect_list(struct(anchor, is_hot, start, windows))",
    )
    exploded = fragments_by_piece.join(pieces, ["doc_id", "origin"]).selectExpr(
        "doc_id", "origin", "content", "inline(cuts)"
    )
    content_expr = f"substring(content, start - origin + 1, windows + {length - 1})"
    return project(
        exploded, "anchor", "is_hot", "doc_id", content=content_expr, origin="start"
    )


def _find_repeated_windows(
    pieces: DataFrame, length: int, checkpoint: Materializer
) -> Iterator[DataFrame]:
    """Yield DataFrames of disjoint window runs that together cover exactly the windows with an earlier occurrence."""
    for seed in sorted({max(1, round(ratio * length)) for ratio in SEED_LENGTH_RATIOS}):
        fragments = _filter_shared_anchors(
            pieces.mapInArrow(
                partial(_extract_fragment_batches, length, seed), _FRAGMENT_SCHEMA
            ),
            checkpoint,
        )
        distinct_fragments = checkpoint(
            aggregate(
                fragments,
                ["anchor", "digest"],
                first="min(struct(doc_id, start, origin, windows))",
            )
        )
        occurrences = lookup_join(fragments, distinct_fragments, ["anchor", "digest"])
        yield checkpoint(
            occurrences.filter("doc_id <> first.doc_id OR start <> first.start").select(
                "doc_id", "start", "windows"
            )
        )
        if seed == length:
            return

        shared_anchors = (
            distinct_fragments.groupBy("anchor").count().filter("count > 1")
        )
        shared_anchors = project(
            shared_anchors, "anchor", is_hot=f"count > {MAX_FRAGMENTS_PER_ANCHOR}"
        )
        candidates = lookup_join(
            distinct_fragments.select("anchor", "first.*"), shared_anchors, "anchor"
        )
        candidates = checkpoint(_with_content(candidates, pieces, length))
        bytes_by_hot_flag = dict(
            aggregate(candidates, ["is_hot"], size="sum(length(content))").collect()
        )
        if False in bytes_by_hot_flag:
            yield checkpoint(
                _merge_transforms(
                    candidates.filter("NOT is_hot"), bytes_by_hot_flag[False], length
                )
            )
        if True not in bytes_by_hot_flag:
            return
        pieces = candidates.filter("is_hot").select("doc_id", "origin", "content")


def find_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the maximal byte `spans` covered by windows that also occur earlier in the corpus.

    Expects one row per `doc_id`. Documents with no repeats are omitted.
    """
    texts = project(docs, "doc_id", whole=TEXT_BYTES).filter(
        f"length(whole) >= {min_bytes}"
    )
    pieces = add_columns(
        texts,
        origin=f"explode(sequence(0L, length(whole) - {min_bytes}L, {WINDOWS_PER_PIECE}L))",
    )
    content_expr = f"substring(whole, origin + 1, {WINDOWS_PER_PIECE + min_bytes - 1})"
    with workspace(docs.sparkSession) as checkpoint:
        windows = union_all(
            _find_repeated_windows(
                project(pieces, "doc_id", "origin", content=content_expr),
                min_bytes,
                checkpoint,
            )
        )
        byte_range_expr = f"struct(start, start + windows + {min_bytes - 1} AS end)"
        runs = aggregate(
            windows, ["doc_id"], runs=f"sort_array(collect_list({byte_range_expr}))"
        )
        span_starts = (
            "filter(runs, (run, i) -> (get(runs, i - 1).end >= run.start) IS NOT TRUE)"
        )
        span_ends = (
            "filter(runs, (run, i) -> (get(runs, i + 1).start <= run.end) IS NOT TRUE)"
        )
        spans_expr = f"zip_with({span_starts}, {span_ends}, (head, tail) -> struct(head.start AS start, tail.end AS end))"
        return materialize(project(runs, "doc_id", spans=spans_expr))


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then start offset; they may overlap but never span documents. Returns one
    row per document with `doc_id`, `n_bytes`, the removed `spans` (0-based `start`, exclusive `end`) and the `kept`
    bytes, which are binary because a span may end mid-character. Null text is treated as empty, and text shorter
    than `min_bytes` is kept in full no matter how often it occurs.
    """
    if min_bytes < 1:
        raise ParameterError("a repeat has at least one byte")
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    docs_with_spans = docs.join(find_repeated_spans(docs, min_bytes), "doc_id", "left")
    docs_with_spans = project(
        docs_with_spans, "doc_id", whole=TEXT_BYTES, spans="coalesce(spans, array())"
    )
    gap_bounds = (
        "array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(whole)))"
    )
    segments_expr = f"zip_with({gap_bounds}, (start, stop) -> string(substring(whole, start + 1, stop - start)))"
    retained_expr = f"binary(array_join({segments_expr}, ''))"
    return project(
        docs_with_spans,
        "doc_id",
        n_bytes="bigint(length(whole))",
        spans="spans",
        kept=retained_expr,
    )
