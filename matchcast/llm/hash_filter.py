"""A fixed-size bitmap that lets tasks test whether a 64-bit hash may be present in a table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.documents import FILTER_WORDS


@dataclass(frozen=True, eq=False)
class HashFilter:
    """Single-hash Bloom filter: no false negatives, but more false positives as it fills. An exact join must follow."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, size: int = FILTER_WORDS) -> HashFilter:
        """Build a filter from a non-null column. The driver collects at most ``size`` words regardless of row count."""
        word_idx = F.expr(f"int(pmod(shiftright({column}, 6), {size})) AS word")
        nonzero = (
            df.groupBy(word_idx)
            .agg(F.expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[nonzero["word"].to_numpy()] = nonzero["bits"].to_numpy()
        return cls(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed hashes that may be present."""
        return self.words[(hashes >> 6) % len(self.words)] >> (hashes & 63) & 1 == 1
