"""Detect benchmark contamination in training documents with greedy string tiling, even if passages are reordered.

A seed is an n-gram of `min_match` words, and every tile consists of seeds shared by the document and the benchmark
item. Documents are therefore first reduced to the excerpts whose seeds pass a fixed-size Bloom filter of benchmark
seeds. A join on seeds then gives an upper bound on each pair's coverage, and only pairs that could reach the
threshold are tiled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from fleetmart.errors import ParameterError
from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.llm.arrays import RollingHash, mix64, chunk_texts
from fleetmart.llm.bit_filter import broadcast_bloom_filter, might_contain
from fleetmart.llm.corpus import to_exact_fraction, deduplicate_by_doc_id
from fleetmart.llm.tiling import Tile, find_greedy_tiles
from fleetmart.llm.words import split_alphanumeric_words
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import materialize, workspace

# A seed found in more items than this is boilerplate, such as a prefix shared by every question in a set.
COMMON_SEED_ITEM_THRESHOLD = 16

_GAP_TOKEN = 0
_HASHES = pa.list_(pa.int64())
_POSITIONS = pa.list_(pa.int32())
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))


def _hash_tokens_and_seeds(
    texts: pa.Array, min_match: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word hashes and seed hashes of each text."""
    for chunk in chunk_texts(texts):
        words = split_alphanumeric_words(texts[chunk])
        tokens = words.hashes()
        seeds = mix64(RollingHash(tokens).windows(min_match))
        for start, end in pairwise(words.offsets.tolist()):
            yield tokens[start:end].view(np.int64), seeds[
                start : max(start, end - min_match + 1)
            ].view(np.int64)


def _tokenize_benchmark_items(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, seeds = (
            pa.array(column, _HASHES)
            for column in zip(*_hash_tokens_and_seeds(batch["text"], min_match))
        )
        yield pa.record_batch(
            {"item_key": batch["item_key"], "item_tokens": tokens, "seeds": seeds}
        )


def _extract_candidate_excerpts(
    min_match: int, known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the tokens and positions covered by seeds that pass the Bloom filter, with a gap token between spans."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "tokens": _HASHES,
            "positions": _POSITIONS,
            "seeds": _HASHES,
        }
    )
    for batch in batches:
        records = []
        for doc_id, (tokens, seeds) in zip(
            batch["doc_id"].to_pylist(),
            _hash_tokens_and_seeds(batch["text"], min_match),
        ):
            hits = might_contain(known.value, seeds)
            if hits.any():
                is_covered = np.convolve(hits, np.ones(min_match, bool))
                positions = np.flatnonzero(
                    is_covered | np.append(False, is_covered[:-1])
                )
                excerpt = np.where(is_covered, tokens, _GAP_TOKEN)[positions]
                records.append(
                    dict(
                        zip(
                            schema.names,
                            (doc_id, excerpt, positions, np.unique(seeds[hits])),
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(records, schema)


def _tile_pairs(
    min_match: int, excerpts: pa.Array, positions: pa.Array, items: pa.Array
) -> pa.Array:
    tilings = []
    for excerpt, doc_positions, item in zip(excerpts, positions, items):
        tiles = find_greedy_tiles(
            excerpt.values.to_numpy(), item.values.to_numpy(), min_match
        )
        tilings.append(
            [
                (doc_positions[tile.text_start].as_py(), tile.item_start, tile.length)
                for tile in tiles
            ]
        )
    return pa.array(tilings, _TILES_TYPE)


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return the (document, item) pairs whose shared seeds could meet the coverage threshold.

    Boilerplate seeds would fan a document out to an entire question set. If they cannot meet an item's threshold
    on their own, they are excluded from the join and counted as matched for every pair that shares another seed.
    """

    def count_covered_words(position_expr: str) -> str:
        return f"size(array_distinct(flatten(transform(collect_set({position_expr}), p -> sequence(p, p + {min_match - 1})))))"

    seeds = items.selectExpr("item_key", "needed", "posexplode(seeds) AS (place, seed)")
    boilerplate_flags = aggregate(
        seeds,
        ["seed"],
        is_stock=f"count(DISTINCT item_key) > {COMMON_SEED_ITEM_THRESHOLD}",
    )
    seeds = lookup_join(seeds, boilerplate_flags, "seed")
    boilerplate_coverage = aggregate(
        seeds,
        ["item_key"],
        stock_words=count_covered_words("IF(is_stock, place, NULL)"),
    )
    probes = seeds.join(boilerplate_coverage, "item_key").filter(
        "NOT is_stock OR stock_words >= needed"
    )
    probes = project(
        probes,
        "seed",
        "item_key",
        "place",
        missing="needed - IF(stock_words < needed, stock_words, 0)",
    )
    shared_seeds = excerpts.selectExpr("doc_id", "explode(seeds) AS seed").join(
        probes, "seed"
    )
    coverage_bounds = aggregate(
        shared_seeds,
        ["doc_id", "item_key", "missing"],
        found=count_covered_words("place"),
    )
    return coverage_bounds.filter("found >= missing").select("doc_id", "item_key")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Find all (document, benchmark item) pairs whose tiles cover at least `min_coverage` of the item's words.

    `benchmark` has columns `item_id` and `text` and may be any size. The result has `doc_id`, `item_id`, `coverage`
    and `tiles`, an array of (`text_start`, `item_start`, `length`) structs measured in words. Matching ignores case
    and punctuation. Null text and text with fewer than `min_match` words never match. Duplicate benchmark rows count
    once, identical texts are reported under each of their ids, and a null `item_id` is preserved.
    """
    if min_match < 1:
        raise ParameterError("a match needs at least one word")
    exact_threshold = to_exact_fraction(min_coverage)
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    benchmark = project(benchmark, "item_id", "text", item_key="xxhash64(text)")

    @arrow_udf("array<struct<text_start: int, item_start: int, length: int>>")
    def compute_tiles(
        excerpts: pa.Array, positions: pa.Array, items: pa.Array
    ) -> pa.Array:
        return _tile_pairs(min_match, excerpts, positions, items)

    with workspace(docs.sparkSession) as checkpoint:
        items = (
            benchmark.drop("item_id")
            .distinct()
            .mapInArrow(
                partial(_tokenize_benchmark_items, min_match),
                "item_key bigint, item_tokens array<bigint>, seeds array<bigint>",
            )
        )
        items = checkpoint(
            add_columns(
                items,
                needed=f"ceil(size(item_tokens) * {exact_threshold.numerator}L / {exact_threshold.denominator})",
            )
        )
        extract_excerpts = partial(
            _extract_candidate_excerpts,
            min_match,
            broadcast_bloom_filter(items.select(explode("seeds"))),
        )
        excerpts = checkpoint(
            docs.mapInArrow(
                extract_excerpts,
                "doc_id bigint, tokens array<bigint>, positions array<int>, seeds array<bigint>",
            )
        )
        pairs = lookup_join(
            _find_candidate_pairs(excerpts, items, min_match), items, "item_key"
        ).join(excerpts, "doc_id")
        tiled_pairs = pairs.withColumn(
            "tiles",
            compute_tiles.asNondeterministic()("tokens", "positions", "item_tokens"),
        )
        tiled_pairs = add_columns(
            tiled_pairs,
            covered="aggregate(tiles.length, 0, (sum, words) -> sum + words)",
        )
        leaks = tiled_pairs.filter("covered >= needed").join(
            benchmark.drop("text").distinct(), "item_key"
        )
        return materialize(
            project(
                leaks,
                "doc_id",
                "item_id",
                coverage="covered / size(item_tokens)",
                tiles="tiles",
            )
        )
