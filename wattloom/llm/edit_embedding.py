"""Edit distance fingerprints using the CGK embedding (Chakraborty, Goldenberg, Koucký, 2016).

A random walk emits the current character, then stays or advances according to a random bit that
depends only on that character and the step number. All texts share the random bits, so two walks
that diverge at an edit drift until they realign, and then stay in sync. A few edits therefore
change only a few output positions, which maps edit distance to Hamming distance.

A fingerprint samples positions across the full length of several walks, one byte per sample. LSH
bands of these samples generate near-duplicate candidates (Zhang and Zhang, KDD 2017), which
:mod:`wattloom.llm.edit_classes` verifies and clusters.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, sequence, substring, xxhash64

from wattloom.llm.arrays import GOLDEN_RATIO_64, mix64, uniform
from wattloom.llm.edit_distance import to_code_points
from wattloom.llm.frames import text_bytes, with_computed_columns

# Walks are vectorised across texts of similar length, so a block should hold many texts.
_BLOCK_BYTES = 2**24
_CELLS_PER_BATCH = 2**24
_STEPS_PER_BATCH = 128
# One vectorised step over all walks costs as much as this many scalar steps.
_SCALAR_WALK_THRESHOLD = 26


@dataclass(frozen=True)
class EmbeddingSettings:
    """Fingerprint settings: ``samples`` bytes from each of ``walks``, with ``band`` samples per key.

    Each sample hashes ``run`` consecutive characters from the sampled position. Longer runs rarely
    collide for unrelated texts, which allows shorter bands that tolerate more edits.
    """

    walks: int = 8
    samples: int = 16
    band: int = 8
    run: int = 1
    seed: int = 0

    @property
    def size(self) -> int:
        return self.walks * self.samples


def with_fingerprint(
    docs: DataFrame,
    embedding: EmbeddingSettings = EmbeddingSettings(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add each text's fingerprint as a fixed-size binary column.

    Long texts are not truncated. Null and empty texts share one fingerprint. Identical texts get
    the same fingerprint in any row or partition. Empty input produces empty output.
    """
    compute = partial(_compute_fingerprints, embedding)
    return with_computed_columns(
        docs, compute, [text_bytes(text)], f"`{name}` binary", _BLOCK_BYTES
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints; 1 for identical texts."""
    positions = sequence(lit(1), length(left))
    matches = F.filter(
        positions, lambda pos: substring(left, pos, 1) == substring(right, pos, 1)
    )
    return F.size(matches) / length(left)


def band_keys(
    fingerprint: Column, embedding: EmbeddingSettings = EmbeddingSettings()
) -> Column:
    """Return one LSH key per band. Texts that share a key are near-duplicate candidates."""
    starts = range(1, embedding.size - embedding.band + 2, embedding.band)
    bands = (
        (lit(start), substring(fingerprint, start, embedding.band)) for start in starts
    )
    return array(*(xxhash64(*band) for band in bands))


def decoded(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _compute_fingerprints(embedding: EmbeddingSettings, texts: pa.Array) -> tuple:
    return ([row.tobytes() for row in samples(decoded(texts), embedding, np.uint8)],)


def samples(
    texts: list[str], embedding: EmbeddingSettings, dtype: type = np.uint64
) -> np.ndarray:
    """Return the sample hashes, indexed by (text, walk, sample). Empty texts get zeros."""
    lengths = np.array([len(text) for text in texts])
    fingerprints = np.zeros((len(texts), embedding.walks, embedding.samples), dtype)
    pending = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    while len(pending):
        max_length = lengths[pending[0]]
        max_batch_size = max(
            1, _CELLS_PER_BATCH // (max(max_length, _STEPS_PER_BATCH) * embedding.walks)
        )
        batch_size = min(
            max_batch_size, np.count_nonzero(lengths[pending] * 2 > max_length)
        )
        rows = pending[:batch_size]
        pending = pending[batch_size:]
        codes = np.zeros((batch_size, max_length), np.uint32)
        for row_codes, row in zip(codes, rows, strict=True):
            row_codes[: lengths[row]] = to_code_points(texts[row])
        fingerprints[rows] = _compute_sample_hashes(codes, lengths[rows], embedding)
    return fingerprints


def generate_random_bits(embedding: EmbeddingSettings) -> np.ndarray:
    """Generate the random bits shared by all texts. True means advance to the next character."""
    return uniform(np.array([embedding.seed]), np.arange(2**16)) < 0.5


def random_bit_offsets(codes: np.ndarray) -> np.ndarray:
    """Return each character's base offset into the random bits, to which the step is added."""
    return (codes * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def walk_start_steps(embedding: EmbeddingSettings) -> np.ndarray:
    """Return each walk's initial step number, so that walks use different random bits."""
    return mix64(np.arange(embedding.walks) + embedding.seed).astype(np.uint16)


def compute_repeat_counts(
    codes: np.ndarray, lengths: np.ndarray, embedding: EmbeddingSettings
) -> np.ndarray:
    """Count how often each character is emitted, indexed by (character, walk, text); 0 for padding."""
    advance_positions = np.flatnonzero(np.tile(generate_random_bits(embedding), 2))
    bit_positions = np.arange(2**16)
    steps_to_advance = (
        advance_positions[np.searchsorted(advance_positions, bit_positions)]
        - bit_positions
        + 1
    ).astype(np.uint8)
    offsets = np.ascontiguousarray(random_bit_offsets(codes).T)
    padded_length = -(-len(offsets) // _STEPS_PER_BATCH) * _STEPS_PER_BATCH
    repeat_counts = np.zeros((padded_length, embedding.walks, len(codes)), np.uint8)
    steps = np.repeat(walk_start_steps(embedding)[:, None], len(codes), axis=1)
    if steps.size < _SCALAR_WALK_THRESHOLD:
        for (walk_idx, text_idx), start_step in np.ndenumerate(steps):
            walk_counts = _run_scalar_walk(
                steps_to_advance.tobytes(),
                offsets[:, text_idx].copy().data,
                int(start_step),
            )
            repeat_counts[: len(offsets), walk_idx, text_idx] = np.frombuffer(
                bytes(walk_counts), np.uint8
            )
    else:
        for offset, counts in zip(offsets, repeat_counts):
            steps += steps_to_advance.take(steps + offset, out=counts, mode="wrap")
    repeat_counts *= (np.arange(padded_length)[:, None] < lengths)[:, None]
    return repeat_counts


def _run_scalar_walk(
    steps_to_advance: bytes, offsets: Iterable[int], step: int
) -> Iterator[int]:
    for offset in offsets:
        count = steps_to_advance[(step + offset) & 0xFFFF]
        step += count
        yield count


def _compute_sample_hashes(
    codes: np.ndarray, lengths: np.ndarray, embedding: EmbeddingSettings
) -> np.ndarray:
    """Hash the sampled position and its characters for each text, walk and sample."""
    repeat_counts = compute_repeat_counts(codes, lengths, embedding)
    chunks = repeat_counts.reshape(-1, _STEPS_PER_BATCH, *repeat_counts.shape[1:])
    chunk_ends = np.cumsum(chunks.sum(axis=1, dtype=np.uint16), axis=0, dtype=np.int64)
    text_idx, walk_idx, sample_idx = np.indices(
        (len(codes), embedding.walks, embedding.samples)
    ).reshape(3, -1)
    slots = walk_idx * embedding.samples + sample_idx
    positions = _sample_consistent_positions(
        slots, chunk_ends[-1, walk_idx, text_idx], embedding
    )

    # Flatten all walks' chunk ends into one sorted array to binary-search each position's chunk.
    stride = chunk_ends[-1].max() + 1
    flat_walk_idx = walk_idx * len(codes) + text_idx
    ends_by_walk = chunk_ends.reshape(len(chunk_ends), -1).T
    sorted_ends = (
        ends_by_walk + stride * np.arange(len(ends_by_walk))[:, None]
    ).ravel()
    chunk_idx = np.searchsorted(
        sorted_ends, positions + stride * flat_walk_idx, "right"
    ) - flat_walk_idx * len(chunk_ends)
    remaining = (
        positions
        - np.where(chunk_idx > 0, ends_by_walk[flat_walk_idx, chunk_idx - 1], 0)
    ).astype(np.int16)
    char_idx = chunk_idx * _STEPS_PER_BATCH
    cell_idx = chunk_idx * _STEPS_PER_BATCH * len(ends_by_walk) + flat_walk_idx
    for step in range(_STEPS_PER_BATCH - 1):
        remaining -= repeat_counts.ravel()[step * len(ends_by_walk) :].take(cell_idx)
        char_idx += remaining >= 0
    hashes = mix64(positions * embedding.size + slots)
    # Wrap runs around to the start, or unrelated texts would collide on samples near their ends.
    for offset in range(embedding.run):
        hashes = mix64(
            hashes
            + codes[text_idx, (char_idx + offset) % lengths[text_idx]] * GOLDEN_RATIO_64
        )
    return hashes.reshape(len(codes), embedding.walks, -1)


def _sample_consistent_positions(
    slots: np.ndarray, sizes: np.ndarray, embedding: EmbeddingSettings
) -> np.ndarray:
    """Sample a uniform position below each size; a slot's position rarely changes with the size.

    Uses jump consistent hashing (Lamping and Veach, 2014): each slot generates the increasing
    positions that reservoir sampling would select, and takes the last one within the walk.
    """
    keys = mix64(np.arange(embedding.size) + (embedding.seed << 32))
    candidates = np.zeros(embedding.size)
    positions = np.zeros(len(slots))
    iteration = np.zeros(1)
    while candidates.min() < sizes.max():
        positions = np.where(candidates[slots] < sizes, candidates[slots], positions)
        candidates = np.minimum(
            np.floor((candidates + 1) / (1 - uniform(keys, iteration))), 2.0**60
        )
        iteration += 1
    return positions.astype(np.int64)
