"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using PartEnum signatures.

Similar documents always share a signature, and documents that share one form a bucket. Enumerating a bucket's
pairs would be quadratic in the number of duplicates, so documents are compared within blocks instead:

1. Each document is assigned to the leader (a bucket's smallest id) whose shared buckets have the largest total
   size. Each leader's followers are partitioned into bounded-size blocks and compared within them. A small sample
   of followers is replicated to all of that leader's blocks to connect them.
2. If a bucket still spans several components and blocks, the documents outside its largest component are
   replicated to the other members' blocks as probes.

After these steps, any two documents in a bucket are either in the same component or have been compared.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fleetmart.errors import ParameterError
from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.llm.arrays import (
    RollingHash,
    to_list_array,
    mix64,
    run_offsets,
    run_start_mask,
    chunk_texts,
)
from fleetmart.llm.bit_filter import broadcast_bloom_filter, might_contain
from fleetmart.llm.corpus import to_exact_fraction, deduplicate_by_doc_id
from fleetmart.llm.partenum import Block, PartEnum
from fleetmart.llm.words import split_on_whitespace
from fleetmart.operators.components import connected_components
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import Materializer, materialize, workspace

CHUNK_BYTES = 1 << 22
MAX_COMMON_SHINGLES = 1 << 21
MIN_COMMON_COUNT = 4
SHINGLES_PER_SLOT = 1 << 19
HOT_SIGNATURE_THRESHOLD = 8
BLOCK_SHINGLES = 1 << 21
BLOCK_DOCUMENTS = 2048
SCOUTS = 16
EDGES_PER_BATCH = 10_000

_HOT_FLAG = np.uint64(1)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for chunk in chunk_texts(texts):
        words = split_on_whitespace(texts[chunk])
        hasher = RollingHash(words.hashes())
        window_hashes = mix64(hasher.windows(width))
        text_hashes = hasher.spans(words.offsets[:-1], words.offsets[1:])
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            if end - start < width:
                yield text_hashes[row : row + (end > start)]
            else:
                shingles = np.sort(window_hashes[start : end - width + 1])
                yield shingles[run_start_mask(shingles)]


def _iter_shingle_set_chunks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
            yield batch["doc_id"][chunk].to_numpy(), list(
                iter_shingle_sets(batch["text"][chunk], width)
            )


def _compute_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk with each document's set size and the counts of shingles found in multiple documents."""
    for doc_ids, shingle_sets in _iter_shingle_set_chunks(width, batches):
        shingles, counts = np.unique(
            np.concatenate(shingle_sets).view(np.int64), return_counts=True
        )
        columns = (
            doc_ids,
            np.array([len(shingle_set) for shingle_set in shingle_sets]),
            shingles[counts > 1],
            counts[counts > 1],
        )
        yield pa.record_batch(
            [to_list_array([0, len(c)], c) for c in columns],
            ["doc_id", "n_shingles", "shingle", "count"],
        )


def _broadcast_common_shingles(shingle_stats: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of boilerplate shingles. It affects only signature ordering, never the result."""
    chunk_counts = shingle_stats.selectExpr("inline(arrays_zip(shingle, count))")
    min_count = max(
        MIN_COMMON_COUNT,
        (chunk_counts.groupBy().sum("count").first()[0] or 0) // MAX_COMMON_SHINGLES
        + 1,
    )
    totals = aggregate(chunk_counts, ["shingle"], total="sum(count)")
    return broadcast_bloom_filter(
        totals.filter(f"total >= {min_count}").select("shingle")
    )


def _generate_signatures(
    scheme: PartEnum,
    width: int,
    common: Broadcast,
    slots: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield signatures and their document ids, packed into one row per chunk and slot (hash partition).

    A signature that is frequent within a chunk is flagged as hot. One of its documents goes to the unsalted slot to
    propagate the flag to documents from other chunks, and the rest are salted across all slots to avoid skew.
    """
    for doc_ids, shingle_sets in _iter_shingle_set_chunks(width, batches):
        signatures_per_doc = [
            scheme.signatures(shingles, might_contain(common.value, shingles))
            for shingles in shingle_sets
        ]
        signatures = np.concatenate(signatures_per_doc) & ~_HOT_FLAG
        order = signatures.argsort()
        signatures, signature_doc_ids = (
            signatures[order],
            np.repeat(doc_ids, [len(sigs) for sigs in signatures_per_doc])[order],
        )
        counts = np.diff(run_offsets(signatures))
        is_hot = np.repeat(counts >= HOT_SIGNATURE_THRESHOLD, counts)
        slot = (
            mix64(
                signatures
                + signature_doc_ids.view(np.uint64)
                * (is_hot & ~run_start_mask(signatures))
            )
            % slots
        ).view(np.int64)
        order = slot.argsort()
        offsets = run_offsets(slot[order])
        list_columns = [
            to_list_array(offsets, column[order])
            for column in ((signatures | is_hot).view(np.int64), signature_doc_ids)
        ]
        yield pa.record_batch(
            [slot[order][offsets[:-1]], *list_columns],
            ["slot", "signatures", "holders"],
        )


def _find_shared_signatures(slot: pa.Table) -> pa.Table:
    """Return the (`bucket`, `doc_id`) memberships for a slot's shared or hot signatures.

    An unsalted bucket is identified by a hash of its members, so identical buckets can be deduplicated.
    """
    signatures, doc_ids = (
        slot[name].combine_chunks().flatten().to_numpy()
        for name in ("signatures", "holders")
    )
    order = signatures.argsort()
    signatures = signatures[order].view(np.uint64)
    doc_ids = doc_ids[order]
    offsets = run_offsets(signatures | _HOT_FLAG)
    counts = np.diff(offsets)
    last_signatures = signatures[offsets[1:] - 1]
    is_hot = (last_signatures & _HOT_FLAG).astype(bool)
    bucket_ids = np.where(
        is_hot,
        last_signatures,
        np.add.reduceat(mix64(~mix64(doc_ids.view(np.uint64))), offsets[:-1]),
    )
    is_shared = np.repeat(is_hot | (counts > 1), counts)
    return pa.table(
        {
            "bucket": np.repeat(bucket_ids, counts)[is_shared].view(np.int64),
            "doc_id": doc_ids[is_shared],
        }
    )


def _compare_within_blocks(
    threshold: Fraction,
    width: int,
    among_residents: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield similarity edges from rows sorted by block, with each block's own documents before its probes.

    Only one block's own documents (its residents) are held in memory at a time.
    """

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            keys = (
                batch[name].to_pylist() for name in ("block", "visiting", "component")
            )
            yield from zip(*keys, iter_shingle_sets(batch["text"], width))

    def iter_edges() -> Iterator[tuple[int, int]]:
        for (_, is_probe), group in groupby(iter_rows(), itemgetter(0, 1)):
            labelled_sets = (row[2:] for row in group)
            if not is_probe:
                block = Block(threshold, *zip(*labelled_sets))
                yield from block.inner_links() if among_residents else ()
            else:
                for label, shingles in labelled_sets:
                    yield from block.links_of(label, shingles)

    for edge_batch in batched(iter_edges(), EDGES_PER_BATCH):
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
            ["source", "target"],
        )


def _merge_block_components(
    block_rows: DataFrame, threshold: Fraction, width: int, *, among_residents: bool
) -> DataFrame:
    """Compare the documents in each block and map every linked `component` to its `merged` component."""
    sorted_rows = block_rows.repartition("block").sortWithinPartitions(
        "block", "visiting"
    )
    edges = sorted_rows.mapInArrow(
        partial(_compare_within_blocks, threshold, width, among_residents),
        "source bigint, target bigint",
    )
    return (
        connected_components(edges)
        .select("node", "component")
        .toDF("component", "merged")
    )


def _assign_blocks(
    bucket_members: DataFrame, doc_sizes: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Assign each document a `leader` and a `block`, and attach the leader's `followers` and `blocks` counts."""
    buckets = aggregate(
        bucket_members, ["bucket"], leader="min(doc_id)", weight="count(*)"
    )
    leader_weights = aggregate(
        lookup_join(bucket_members, buckets, "bucket"),
        ["doc_id", "leader"],
        weight="sum(weight)",
    )
    doc_leaders = checkpoint(
        aggregate(
            leader_weights, ["doc_id"], leader="max_by(leader, struct(weight, ~leader))"
        ).join(doc_sizes, "doc_id")
    )
    load_expr = f"sum(greatest(n_shingles / {BLOCK_SHINGLES}, 1 / {BLOCK_DOCUMENTS}))"
    leader_stats = aggregate(
        doc_leaders, ["leader"], followers="count(*)", blocks=f"ceil({load_expr})"
    )
    return add_columns(
        lookup_join(doc_leaders, leader_stats, "leader"),
        block="xxhash64(leader, pmod(xxhash64(doc_id), blocks))",
    )


def _replicate_sample_followers(assigned_docs: DataFrame) -> DataFrame:
    """Return each document in its own block, plus a sample of each leader's followers replicated to its other blocks."""
    multi_block_docs = assigned_docs.filter("blocks > 1")
    sampled_docs = project(
        multi_block_docs.filter(f"pmod(hash(doc_id), followers) < {SCOUTS}"),
        "leader",
        "doc_id",
        "text",
        home="block",
    )
    probes = (
        multi_block_docs.select("leader", "block")
        .distinct()
        .join(sampled_docs, "leader")
        .filter("block <> home")
    )
    build_rows = project(
        assigned_docs, "block", "text", visiting="false", component="doc_id"
    )
    return build_rows.union(
        project(probes, "block", "text", visiting="true", component="doc_id")
    )


def _plan_cross_block_probes(
    bucket_members: DataFrame, labelled_docs: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return the `doc_id` and target `block` of the probes needed to resolve every bucket.

    Documents in a bucket's largest component are not replicated. Each remaining document probes every other block
    that holds part of that component, plus the blocks of other remaining documents that rank above its own.
    """
    member_blocks = bucket_members.join(
        project(labelled_docs, "doc_id", "component", home="struct(followers, block)"),
        "doc_id",
    )
    member_groups = checkpoint(
        aggregate(
            member_blocks,
            ["bucket", "home", "component"],
            doc_ids="collect_list(doc_id)",
        )
    )
    component_sizes = aggregate(
        member_groups, ["bucket", "component"], size="sum(size(doc_ids))"
    )
    bucket_stats = aggregate(
        component_sizes,
        ["bucket"],
        main="max_by(component, struct(size, component))",
        parts="count(*)",
    )
    bucket_blocks = aggregate(
        lookup_join(member_groups, bucket_stats.filter("parts > 1"), "bucket"),
        ["bucket", "home"],
        has_main="any(component = main)",
        sole="IF(count(*) = 1, min(component), NULL)",
        strays="flatten(collect_list(doc_ids) FILTER (WHERE component <> main))",
    ).transform(checkpoint)
    target_blocks = project(
        bucket_blocks, "bucket", host="home", host_has_main="has_main", host_sole="sole"
    )
    block_pairs = bucket_blocks.filter("size(strays) > 0").join(target_blocks, "bucket")
    block_pairs = block_pairs.filter(
        "host <> home AND (host_has_main OR host > home AND (sole = host_sole) IS NOT TRUE)"
    )
    probe_groups = aggregate(
        block_pairs,
        ["home", "host"],
        strays="array_distinct(flatten(collect_set(strays)))",
    )
    return project(probe_groups, doc_id="explode(strays)", block="host.block")


def cluster_by_jaccard(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold` (inclusive).
    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. Text with fewer
    than `shingle_words` words forms a single shingle. Null or blank text has no shingles and is never linked.
    """
    if shingle_words < 1:
        raise ParameterError("a shingle needs at least one word")
    exact_threshold = to_exact_fraction(threshold)
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    with workspace(docs.sparkSession) as checkpoint:
        shingle_stats = docs.mapInArrow(
            partial(_compute_shingle_stats, shingle_words),
            "doc_id array<bigint>, n_shingles array<bigint>, shingle array<bigint>, count array<bigint>",
        ).transform(checkpoint)
        doc_sizes = shingle_stats.selectExpr("inline(arrays_zip(doc_id, n_shingles))")
        slots = (
            doc_sizes.groupBy().sum("n_shingles").first()[0] or 0
        ) // SHINGLES_PER_SLOT
        slots += 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        generate_signatures = partial(
            _generate_signatures,
            PartEnum(exact_threshold),
            shingle_words,
            _broadcast_common_shingles(shingle_stats),
            slots,
        )
        signatures = docs.mapInArrow(
            generate_signatures,
            "slot bigint, signatures array<bigint>, holders array<bigint>",
        )
        shared_signatures = signatures.groupBy("slot").applyInArrow(
            _find_shared_signatures, "bucket bigint, doc_id bigint"
        )
        bucket_members = checkpoint(shared_signatures.distinct())

        assigned_docs = checkpoint(
            _assign_blocks(bucket_members, doc_sizes, checkpoint).join(docs, "doc_id")
        )
        local_components = _merge_block_components(
            _replicate_sample_followers(assigned_docs),
            exact_threshold,
            shingle_words,
            among_residents=True,
        ).toDF("doc_id", "local")
        labelled_docs = add_columns(
            assigned_docs.join(local_components, "doc_id", "left"),
            component="coalesce(local, doc_id)",
        )

        probes = checkpoint(
            _plan_cross_block_probes(bucket_members, labelled_docs, checkpoint)
        )
        build_rows = project(
            lookup_join(labelled_docs, probes.select("block").distinct(), "block"),
            "block",
            "component",
            "text",
        )
        probe_rows = project(
            probes.join(labelled_docs.drop("block"), "doc_id"),
            "block",
            "component",
            "text",
        )
        block_rows = add_columns(build_rows, visiting="false").union(
            add_columns(probe_rows, visiting="true")
        )
        component_merges = _merge_block_components(
            block_rows, exact_threshold, shingle_words, among_residents=False
        )

        clusters = add_columns(
            doc_sizes.join(local_components, "doc_id", "left"),
            component="coalesce(local, doc_id)",
        )
        clusters = lookup_join(clusters, component_merges, "component", "left")
        return materialize(
            project(
                clusters,
                "doc_id",
                "n_shingles",
                component_id="coalesce(merged, component)",
            )
        )
