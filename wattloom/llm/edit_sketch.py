"""MinHash sketches of character n-grams, used to reject most pairs with a large edit distance."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import GOLDEN_RATIO_64, RaggedArray, is_run_start, mix64
from wattloom.llm.edit_distance import to_code_points

_SKETCH_BYTES = 128
# The n-gram length is chosen so that the allowed edits change at most this fraction of n-grams.
_SPOILED_SHARE = 0.4


@dataclass(frozen=True)
class EditTolerance:
    """Near-duplicate threshold: edit distance at most ``share`` times the longer text's length."""

    share: float

    @property
    def chars(self) -> int:
        """The n-gram length, which is also the maximum number of n-grams one edit can change."""
        return max(1, min(int(_SPOILED_SHARE / max(self.share, 1e-9)), 32))

    @property
    def least_likeness(self) -> float:
        """The worst-case :func:`sketch_similarity` of near-duplicates, minus three standard errors."""
        changed_ratio = self.chars * self.share
        return (1 - changed_ratio) / (1 + changed_ratio) - 1.5 / math.sqrt(
            _SKETCH_BYTES
        )

    def sketch(self, text: str) -> bytes:
        """Return a MinHash sketch for estimating n-gram Jaccard similarity, counting repeats."""
        hashes = np.sort(substring_hashes(text, self.chars))
        positions = np.arange(len(text), dtype=np.uint64)
        occurrence_hashes = mix64(
            hashes + positions - np.maximum.accumulate(positions * is_run_start(hashes))
        )
        min_hashes = np.full(_SKETCH_BYTES, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(
            min_hashes,
            (occurrence_hashes % _SKETCH_BYTES).astype(np.intp),
            occurrence_hashes // _SKETCH_BYTES,
        )
        return min_hashes.astype(np.uint8).tobytes()


def substring_hashes(text: str, ngram_size: int) -> np.ndarray:
    """Hash the character n-gram starting at each position, zero-padding past the end of the text."""
    codes = to_code_points(text + "\0" * ngram_size).astype(np.uint64)
    hashes = np.zeros(len(text), np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * GOLDEN_RATIO_64 + codes[offset : offset + len(text)]
    return mix64(hashes)


def sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert a column of sketches to a byte matrix with one row per sketch."""
    return RaggedArray.of_bytes(sketches).values.reshape(-1, _SKETCH_BYTES)


def sketch_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the fraction of equal bytes in each pair of rows from :func:`sketches_to_matrix`."""
    return (left == right).sum(axis=-1, dtype=np.uint16) / _SKETCH_BYTES
