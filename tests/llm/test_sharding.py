from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise
from random import Random
from zlib import crc32

import pytest

from fleetmart.llm import queries, sharding
from tests.comparing import index_by_key, to_records
from tests.llm.building import make_documents_df, make_df, make_dirty_documents_df


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def minimax_size(num_items: int, num_parts: int) -> int:
        if num_parts == 1:
            return prefix_sums[num_items]
        return min(
            max(
                minimax_size(cut, num_parts - 1),
                prefix_sums[num_items] - prefix_sums[cut],
            )
            for cut in range(num_items + 1)
        )

    return minimax_size(len(sizes), num_shards)


@pytest.mark.parametrize(
    ("sizes", "shards"),
    [
        (Random(0).choices(range(1, 100), k=300), 7),
        (Random(1).choices([1, 2, 3, 900], [30, 30, 30, 2], k=300), 9),
        ([5] * 101, 10),
        ([3, 1 << 40, 4], 5),
        ([2, 9], 1),
    ],
)
def test_minimax_cuts_are_optimal_with_coarse_summary(
    spark, monkeypatch, sizes, shards
):
    monkeypatch.setattr(sharding, "FIRST_CELLS", 5)
    monkeypatch.setattr(sharding, "CELLS_PER_SPLIT", 6)
    monkeypatch.setattr(sharding, "NEIGHBOURS_SPLIT", 0)
    end_offsets = list(accumulate(sizes))
    cuts = sharding.compute_minimax_cuts(
        make_df(spark, zip(end_offsets), "end bigint"), shards
    )
    shard_sizes = [end - start for start, end in pairwise([0, *cuts, end_offsets[-1]])]
    assert set(cuts) <= set(end_offsets) and len(shard_sizes) == shards
    assert max(shard_sizes) == optimal_max_shard_size(sizes, shards)
    assert sum(size > 0 for size in shard_sizes) == min(shards, len(sizes))


def test_sample_shards_are_balanced_with_contiguous_slots(spark, sample_dir):
    rows_by_shard = defaultdict(list)
    for row in to_records(queries.balanced_shards(spark, sample_dir)):
        rows_by_shard[row["shard"]].append(row)
    shard_sizes = [sum(row["size"] for row in rows) for rows in rows_by_shard.values()]
    assert sorted(rows_by_shard) == list(range(40)) and max(shard_sizes) < 1.5 * min(
        shard_sizes
    )
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )


def test_colocates_duplicates_and_handles_dirty_rows(cluster_like):
    texts = {5: "é", -1: None, 9: "", 7: "x" * 1_000_000} | dict.fromkeys(
        range(100, 400), "copy"
    )
    actual = index_by_key(
        sharding.assign_shards(
            make_dirty_documents_df(
                cluster_like, texts, "size", "shard", "slot", "end"
            ),
            3,
        ),
        "doc_id",
    )
    expected = {-1: (16, 0, 0), 9: (16, 0, 1), 5: (18, 0, 2), 7: (1_000_016, 1, 0)}
    expected |= {doc_id: (20, 2, doc_id - 100) for doc_id in range(100, 400)}
    assert {
        doc_id: (row["size"], row["shard"], row["slot"])
        for doc_id, row in actual.items()
    } == expected
    assert all(
        row["text_crc32"] == crc32((texts[doc_id] or "").encode())
        for doc_id, row in actual.items()
    )


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    sharding.write_shards(
        make_documents_df(spark, ["a", "b", "c", "d"]), str(tmp_path / "out"), 2
    )
    output_df = spark.read.parquet(str(tmp_path / "out")).select(
        "shard", "slot", "text"
    )
    assert sorted(output_df.collect()) == [
        (0, 0, "a"),
        (0, 1, "b"),
        (1, 0, "c"),
        (1, 1, "d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(make_documents_df(spark, []), 4).collect() == []
