"""Word tokenisation for batches of UTF-8 texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import RaggedArray, sizes_to_bounds, find_true_runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def lower_case(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return texts.holding(
        texts.values | between(texts.values, "A", "Z").view(np.uint8) * 32
    )


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != SPACE) & ~between(data, "\t", "\r")


def is_wordlike(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in ASCII alphanumeric or non-ASCII characters.

    Excludes the Latin-1 controls and symbols U+0080 to U+00BF and the punctuation U+2000 to U+203F.
    """
    word_mask = between(data | 32, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    symbol_idx = np.flatnonzero(data[:-1] == 0xC2)
    punct_idx = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    word_mask[
        np.concatenate(
            (symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2)
        )
    ] = False
    return word_mask


@dataclass(frozen=True)
class Words:
    """Tokenised words, stored as byte ranges into ``texts``. Each text has a trailing space."""

    texts: RaggedArray
    inside: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, is_word_byte=is_visible) -> Words:
        """Lowercase the texts and tokenise into maximal runs of bytes matching ``is_word_byte``."""
        return cls.as_written(lower_case(texts), is_word_byte)

    @classmethod
    def as_written(cls, texts: RaggedArray, is_word_byte=is_visible) -> Words:
        """Tokenise like :meth:`of`, but preserve case."""
        texts = texts.suffixed(SPACE)
        word_mask = is_word_byte(texts.values)
        starts, stops = find_true_runs(word_mask)
        return cls(
            texts, word_mask, starts, stops, np.searchsorted(starts, texts.bounds)
        )

    def numbered(self) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode the words, returning each text's word ids and the batch vocabulary."""
        word_bytes = RaggedArray(
            self.texts.values[self.inside], sizes_to_bounds(self.stops - self.starts)
        )
        encoded = word_bytes.to_binary().dictionary_encode()
        return RaggedArray(encoded.indices.to_numpy(), self.bounds), encoded.dictionary
