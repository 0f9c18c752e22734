"""A Bloom filter that lets scan tasks discard keys that cannot match in a downstream join."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are already hashes, so each probe uses a different bit range instead of rehashing.
_PROBE_SHIFTS = (0, 18, 36)
_BITS_PER_KEY = 256
_MIN_BITS, _MAX_BITS = 1 << 16, 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes, with false positives but no false negatives.

    It uses at most 32 MB regardless of key count. A fuller filter only has more false positives.
    """

    bitmap: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, expected_count: int) -> Self:
        """Build a filter on the executors from a single column of about ``expected_count`` keys."""
        target_bits = 1 << (expected_count * _BITS_PER_KEY).bit_length()
        n_bits = min(max(target_bits, _MIN_BITS), _MAX_BITS)
        probes = [
            F.shiftright(keys[0], shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        bitmap_words = (
            keys.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(n_bits // 64, np.int64)
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return cls(bitmap)

    def admitted(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the signed keys that may be in the set."""
        indices = np.arange(len(keys))
        for shift in _PROBE_SHIFTS:
            bit_positions = (keys >> shift) & (len(self.bitmap) * 64 - 1)
            hits = np.flatnonzero(
                (self.bitmap[bit_positions >> 6] >> (bit_positions & 63)) & 1
            )
            indices, keys = indices[hits], keys[hits]
        return indices
