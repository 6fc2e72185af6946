"""Exact and near-duplicate line removal across a corpus, using only DataFrame operations.

Each distinct line gets a MinHash signature over its character shingles, and lines that match on a band share an LSH
bucket. Members are first verified against the bucket's pivot (its most frequent line), which resolves a duplicate
group of any size with one comparison per member. Only members left outside the bucket's largest connected component
are then compared with the rest. The resulting components match those of an all-pairs comparison within each bucket.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetmart.errors import ParameterError
from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.llm.corpus import (
    to_exact_fraction,
    to_fixed_width,
    ngram_at,
    ngram_starts,
    deduplicate_by_doc_id,
)
from fleetmart.llm.prefilter import may_be_among
from fleetmart.llm.union_find import find, union_edges
from fleetmart.operators.joins import lookup_join
from fleetmart.session import session_settings
from fleetmart.sources.scratch import Materializer, materialize, workspace

SKETCH_WORDS = 16
MEMBERS_PER_LANE = 1024

_LINES = r"split(text, '\n')"
# Intermediate tables hold high-cardinality hashes, so Parquet would build dictionaries only to discard them.
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH parameters. The defaults give over 99% recall at similarity 0.8, and 99.99% at 0.9."""

    shingle_chars: int = 8
    bands: int = 10
    hashes_per_band: int = 4

    def __post_init__(self):
        if min(self.shingle_chars, self.bands, self.hashes_per_band) < 1:
            raise ParameterError("shingles and bands must have positive sizes")

    def recall(self, similarity: float) -> float:
        """Estimate the probability that two lines with the given similarity share a bucket."""
        return 1 - (1 - similarity**self.hashes_per_band) ** self.bands

    def shingles(self, line_col: str) -> str:
        """Return a SQL expression for a line's shingle hashes, including duplicates."""
        size = self.shingle_chars
        hashes_expr = f"transform({ngram_starts('wide', size)}, start -> xxhash64({ngram_at('wide', 'start', size)}))"
        return f"transform(array({to_fixed_width(line_col)}), wide -> {hashes_expr})[0]"


def _extract_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into trimmed, non-blank lines, with each line's hash as its `key`."""
    raw_lines = docs.selectExpr("doc_id", f"posexplode({_LINES}) AS (line_no, raw)")
    # Trimming scans the whole line, so only trim lines that start or end with whitespace.
    needs_trim = (
        r"raw < '!' OR endswith(raw, ' ') OR endswith(raw, '\t') OR endswith(raw, '\r')"
    )
    lines = project(
        raw_lines,
        "doc_id",
        "line_no",
        line=rf"IF({needs_trim}, btrim(raw, ' \t\r'), raw)",
    ).filter("line <> ''")
    return add_columns(lines, key="xxhash64(line)")


def _build_shingle_sets(lines: DataFrame, config: LshConfig) -> DataFrame:
    """Compute `distinct_shingles` for each line.

    This is a separate step because its higher-order functions would disable codegen for the downstream steps.
    """
    return project(
        lines, "key", distinct_shingles=f"array_distinct({config.shingles('line')})"
    )


def _compute_minhashes(lines: DataFrame, shingle_size: int, num_bins: int) -> DataFrame:
    """Compute each distinct line's `occurrences` and its minimum shingle rank per bin (null for empty bins).

    Uses one-permutation hashing: a single hash gives a shingle both its bin (`target`) and its `rank`. Duplicates
    do not affect the minimum, so no set is needed: shingles stream through generated code into the partial
    aggregate and are never shuffled.
    """
    fixed_width_lines = project(lines, "key", wide=to_fixed_width("line"))
    binned_shingles = add_columns(
        add_columns(
            fixed_width_lines,
            start=f"explode_outer({ngram_starts('wide', shingle_size)})",
        ),
        hash=f"xxhash64(0, xxhash64({ngram_at('wide', 'start', shingle_size)}))",
        target=f"shiftright(shiftrightunsigned(hash, 32) * {num_bins}, 32)",
        rank=f"hash & {(1 << 32) - 1}",
    )
    min_exprs = {
        f"min_{bin_id}": f"min(rank) FILTER (WHERE target = {bin_id})"
        for bin_id in range(num_bins)
    }
    return aggregate(
        binned_shingles,
        ["key"],
        occurrences="count(*) FILTER (WHERE start = 1)",
        **min_exprs,
    )


def _deterministic_shuffle(numbers: range, salt: str) -> list[int]:
    return sorted(
        numbers, key=lambda number: sha256(f"{salt} {number}".encode()).digest()
    )


def _densify_minhashes(num_bins: int) -> list[str]:
    """Return a SQL expression per bin for its minimum, falling back to other bins in a fixed pseudorandom order.

    Two lines of any length then match on a bin with probability equal to their similarity (Shrivastava, "Optimal
    densification for fast and accurate minwise hashing", 2017). All bins use the same probe offsets around one ring,
    which spreads a short line's few minima evenly and gives better recall than independent probe orders.
    """
    ring = _deterministic_shuffle(range(num_bins), "ring")
    offsets = [0, *_deterministic_shuffle(range(1, num_bins), "step")]
    positions = map(ring.index, range(num_bins))
    return [
        f"coalesce({', '.join(f'min_{ring[(pos + offset) % num_bins]}' for offset in offsets)})"
        for pos in positions
    ]


def _compute_band_hashes(lines: DataFrame, config: LshConfig) -> DataFrame:
    """Compute each distinct line's `occurrences` and LSH `buckets`. Buckets depend only on the line's shingle set."""
    num_bins = config.bands * config.hashes_per_band
    bands = batched(_densify_minhashes(num_bins), config.hashes_per_band)
    bucket_exprs = {
        f"bucket_{band_id}": f"xxhash64({band_id}, {', '.join(band)})"
        for band_id, band in enumerate(bands)
    }
    signatures = _compute_minhashes(lines, config.shingle_chars, num_bins)
    for name, bucket_expr in bucket_exprs.items():
        # Codegen emits a separate method per generator; one method for all bands would be too large for the JVM to compile.
        signatures = add_columns(
            signatures, **{name: f"explode_outer(array({bucket_expr}))"}
        )
    return project(
        signatures, "key", "occurrences", buckets=f"array({', '.join(bucket_exprs)})"
    )


def _filter_possible_duplicates(df: DataFrame, hash_col: str) -> DataFrame:
    """Keep all rows with a duplicated `hash_col` value, allowing false positives. Only the hashes are shuffled."""
    return df.filter(
        may_be_among(df.groupBy(hash_col).count().filter("count > 1"), hash_col)
    )


def _get_bucket_members(signatures: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return `bucket`, `key` and `pivot` (the bucket's most frequent key) for buckets with multiple distinct lines."""
    weighted = add_columns(
        signatures, weight="shiftleft(occurrences, 24) + pmod(key, shiftleft(1, 24))"
    )
    members = checkpoint(
        _filter_possible_duplicates(
            project(weighted, "key", "weight", bucket="explode_outer(buckets)"),
            "bucket",
        )
    )
    pivots = aggregate(
        members, ["bucket"], pivot="max_by(key, weight)", size="count(*)"
    ).filter("size > 1")
    return lookup_join(members, pivots.hint("shuffle_hash"), "bucket").select(
        "bucket", "key", "pivot"
    )


def _close(distance: str, total_size: str, threshold: Fraction) -> str:
    """Return a SQL predicate for Jaccard similarity >= `threshold`, where `distance` is the symmetric difference size."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({distance}) * {denominator + numerator}L <= ({total_size}) * {denominator - numerator}L"


def _sketches(texts: DataFrame, config: LshConfig) -> DataFrame:
    """Compute each line's distinct shingle count (`shingles`) and a parity sketch stored as 64-bit words."""
    shingles = project(
        _build_shingle_sets(texts, config),
        "key",
        shingle="explode_outer(distinct_shingles)",
    )
    bits = add_columns(
        shingles,
        word=f"shiftright(shingle, 6) & {SKETCH_WORDS - 1}",
        bit="shiftleft(1L, int(shingle & 63))",
    )
    sketch_exprs = {
        f"sketch_{n}": f"coalesce(bit_xor(bit) FILTER (WHERE word = {n}), 0)"
        for n in range(SKETCH_WORDS)
    }
    return aggregate(bits, ["key"], shingles="count(*)", **sketch_exprs)


def _may_be_similar(threshold: Fraction) -> str:
    """Return a SQL prefilter with no false negatives: size and sketch differences are lower bounds on set distance."""
    hamming_distance = " + ".join(
        f"bit_count(sketch_{word} ^ other_sketch_{word})"
        for word in range(SKETCH_WORDS)
    )
    lower_bounds = ("abs(shingles - other_shingles)", hamming_distance)
    return " AND ".join(
        _close(distance, "shingles + other_shingles", threshold)
        for distance in lower_bounds
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LshConfig, threshold: Fraction
) -> DataFrame:
    """Return `key` and `other_key` for pairs whose exact Jaccard similarity meets the threshold."""
    pairs = project(
        pairs, "key", "other_key", both_sizes="shingles + other_shingles"
    ).distinct()
    pairs = lookup_join(
        lookup_join(pairs, _add_other_prefix(texts), "other_key"), texts, "key"
    )
    union_size = (
        f"size(array_union({config.shingles('line')}, {config.shingles('other_line')}))"
    )
    return pairs.filter(
        _close(f"2 * {union_size} - both_sizes", "both_sizes", threshold)
    ).select("key", "other_key")


def _find_pivot_pairs(
    members: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = project(members, "key", other_key="pivot").distinct()
    return lookup_join(
        pairs.join(sketches, "key"), _add_other_prefix(sketches), "other_key"
    ).filter(_may_be_similar(threshold))


def _filter_multi_component_buckets(
    members: DataFrame, forest: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return members of multi-component buckets, with their `root` and the largest component's root as `main`."""
    members_with_root = checkpoint(find(members, forest, "key", "root"))
    component_sizes = aggregate(members_with_root, ["bucket", "root"], size="count(*)")
    agg_exprs = {
        "main": "max_by(root, struct(size, root))",
        "lanes": f"ceil(sum(size) / {MEMBERS_PER_LANE})",
    }
    unresolved_buckets = (
        aggregate(component_sizes, ["bucket"], **agg_exprs, parts="count(*)")
        .filter("parts > 1")
        .drop("parts")
    )
    return checkpoint(lookup_join(members_with_root, unresolved_buckets, "bucket"))


def _find_cross_component_pairs(
    bucket_members: DataFrame,
    sketches: DataFrame,
    threshold: Fraction,
    checkpoint: Materializer,
) -> DataFrame:
    """Find candidate pairs that share a bucket, belong to different components and pass the sketch prefilter.

    Large buckets are salted by `lane`, and members outside the largest component are replicated to every salt value.
    """
    members = checkpoint(bucket_members.join(sketches, "key"))
    salted = add_columns(members, lane="pmod(key, lanes)")
    replicated = _add_other_prefix(
        add_columns(
            members.filter("root <> main"), lane="explode(sequence(0L, lanes - 1))"
        )
    )
    join_condition = "bucket = other_bucket AND lane = other_lane AND (root = main OR root < other_root)"
    return salted.join(
        replicated, expr(f"{join_condition} AND {_may_be_similar(threshold)}")
    )


def _assign_line_components(
    lines: DataFrame, config: LshConfig, threshold: Fraction, checkpoint: Materializer
) -> DataFrame:
    """Return `doc_id`, `line_no` and component `root` for a superset of the lines that repeat or share a bucket."""
    signatures = checkpoint(_compute_band_hashes(lines, config))
    members = checkpoint(_get_bucket_members(signatures, checkpoint))
    candidate_keys = members.select("key").union(
        signatures.filter("occurrences > 1").select("key")
    )
    candidate_lines = checkpoint(lines.filter(may_be_among(candidate_keys, "key")))
    texts = candidate_lines.select("key", "line")
    texts = checkpoint(
        lookup_join(
            texts, members.select("key").distinct().hint("shuffle_hash"), "key"
        ).distinct()
    )
    sketches = checkpoint(_sketches(texts, config))

    non_pivots = members.filter("key <> pivot")
    forest = union_edges(
        _verify_pairs(
            _find_pivot_pairs(non_pivots, sketches, threshold), texts, config, threshold
        ),
        checkpoint,
    )
    remaining_pairs = _find_cross_component_pairs(
        _filter_multi_component_buckets(non_pivots.drop("pivot"), forest, checkpoint),
        sketches,
        threshold,
        checkpoint,
    )
    forest = union_edges(
        _verify_pairs(remaining_pairs, texts, config, threshold), checkpoint, forest
    )
    return find(candidate_lines.drop("line"), forest, "key", "root").drop("key")


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, config: LshConfig = LshConfig()
) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each connected component by `doc_id` and line number.

    Lines are split on line feeds and match when their Jaccard similarity is at least `threshold`. Matching is
    case-sensitive and ignores surrounding whitespace. A line shorter than a shingle matches only exact duplicates.
    Lines and shingles are compared by 64-bit hash. Every document is returned with all its columns, with duplicates
    removed from `text` and their 0-based line numbers in `removed_lines`. Blank lines and null texts are preserved.
    """
    exact_threshold = to_exact_fraction(threshold)
    docs = deduplicate_by_doc_id(docs.drop("removed_lines"))
    with workspace(docs.sparkSession) as checkpoint, session_settings(
        docs.sparkSession, _PLAIN_ENCODING
    ):
        line_components = checkpoint(
            _assign_line_components(
                _extract_lines(docs), config, exact_threshold, checkpoint
            )
        )
        first_lines = aggregate(
            line_components,
            ["root"],
            first="min(struct(doc_id, line_no))",
            size="count(*)",
        ).filter("size > 1")
        duplicates = lookup_join(line_components, first_lines, "root").filter(
            "struct(doc_id, line_no) <> first"
        )
        removed_by_doc = materialize(
            aggregate(
                duplicates,
                ["doc_id"],
                removed_lines="sort_array(collect_list(line_no))",
            )
        )
    retained_expr = "transform(array_except(sequence(0, size(all_lines) - 1), removed_lines), n -> all_lines[n])"
    text_expr = rf"IF(removed_lines IS NULL, text, array_join(transform(array({_LINES}), all_lines -> {retained_expr})[0], '\n'))"
    joined = docs.join(removed_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return joined.withColumns(
        {
            "text": expr(text_expr),
            "removed_lines": expr("coalesce(removed_lines, array())"),
        }
    )
