"""A fixed-size Bloom filter that is safe to broadcast regardless of how many hashes it holds."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, project

FILTER_WORDS = 1 << 19


def broadcast_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a 4 MiB blocked Bloom filter built from one bigint column. Each hash sets two bits of a 64-bit word."""
    bit_masks = project(
        hashes.toDF("hash"),
        word=f"shiftright(hash, 12) & {FILTER_WORDS - 1}",
        bits="shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))",
    )
    word_indices, word_values = aggregate(
        bit_masks, ["word"], bits="bit_or(bits)"
    ).toArrow()
    bloom_filter = np.zeros(FILTER_WORDS, np.int64)
    bloom_filter[word_indices.to_numpy()] = word_values.to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bloom_filter)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. There are no false negatives; false positives increase as the filter fills."""
    hashes = hashes.view(np.int64)
    words = bloom_filter[(hashes >> 12) & (FILTER_WORDS - 1)]
    return ((words >> (hashes & 63)) & (words >> ((hashes >> 6) & 63)) & 1).astype(bool)
