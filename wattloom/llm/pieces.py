"""Sampled SentencePiece segmentations (Kudo, ACL 2018) and their lossless decoding.

The possible segmentations of a text form a lattice over its byte positions. Forward filtering sums
the weights of the paths into each position. Backward sampling then traverses from end to start and
picks each piece by its normalised weight, which samples a full path in proportion to its weight.

The lattice splits into independent chunks wherever no piece spans two adjacent bytes, roughly at
word boundaries. The forward pass runs once per distinct chunk in a block, and each occurrence is
sampled independently. Random draws depend only on the seed, the row's key and the position, not on
partitioning or task retries.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from wattloom.functions.cells import column
from wattloom.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges, uniform
from wattloom.llm.frames import with_computed_columns
from wattloom.llm.words import SPACE

DEFAULT_MODEL = "piece_bpe_32k.model"
# Log weight that penalises byte fallback for a character that has its own piece.
_DISALLOWED_LOG_PROB = -1e4


class PieceModel:
    """A vocabulary stored as a byte-level trie, with a log probability for each piece."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        """``pieces`` maps id to (text, log probability); ``byte_ids`` are the byte fallback ids."""
        spellings = [b""] * (max(*pieces, *byte_ids) + 1)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.log_probability = np.zeros(len(spellings))
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for value, byte_id in enumerate(byte_ids):
            spellings[byte_id] = bytes([value])

        children, terminal_nodes = {}, {}
        for piece_id, (piece, log_probability) in pieces.items():
            spellings[piece_id] = piece_bytes = piece.encode()
            self.log_probability[piece_id] = log_probability
            self.joinable[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
            node = 0
            for value in piece_bytes:
                node = children.setdefault(node * 256 + value, len(children) + 1)
            terminal_nodes[node] = piece_id
        self.spellings = RaggedArray.of_bytes(pa.array(spellings))
        self._branches = np.fromiter(children, np.int64)
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[list(terminal_nodes)] = list(terminal_nodes.values())
        self._children = None

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a SentencePiece model with byte fallback, by default from ``TOKENIZER_DIR``.

        A unigram model's scores are log probabilities. A BPE model stores integer merge ranks
        instead, which are converted to probabilities using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = np.flatnonzero(
            ~np.any(
                [check(list(range(len(model)))) for check in special_checks], axis=0
            )
        )
        scores = np.array(model.get_score(ids.tolist()))
        if np.all(scores == np.rint(scores)):
            weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 10)
            scores = np.log(weights / weights.sum())
        texts = [piece.replace("▁", " ") for piece in model.id_to_piece(ids.tolist())]
        return cls(dict(zip(ids.tolist(), zip(texts, scores))), byte_ids)

    def matches(self, chunks: RaggedArray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and ids of matching pieces for each byte length, from 1 up."""
        if self._children is None:
            nodes = len(self._piece_at)
            self._children = np.zeros(nodes * 256, np.min_scalar_type(nodes))
            self._children[self._branches] = np.arange(1, nodes)
        chunk_ends = np.repeat(chunks.bounds[1:], chunks.sizes)
        starts = np.arange(len(chunks.values))
        nodes = np.zeros(len(starts), np.int64)
        by_length = []
        while len(starts):
            nodes = self._children[nodes * 256 + chunks.values[starts + len(by_length)]]
            ids = self._piece_at[nodes]
            hits = np.flatnonzero(ids >= 0)
            by_length.append((starts[hits], ids[hits]))
            active = np.flatnonzero(
                (nodes > 0) & (starts + len(by_length) < chunk_ends[starts])
            )
            starts = starts[active]
            nodes = nodes[active].astype(np.int64)
        return by_length


@dataclass(frozen=True)
class _Lattice:
    """Edges grouped by target node; ``share`` is each edge's fraction of that node's weight."""

    last_node: np.ndarray
    edge_bounds: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    share: np.ndarray


def encode(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add sampled ``piece_ids``, their count ``n_pieces``, and a ``lossless`` round-trip flag.

    A segmentation is sampled in proportion to its probability to the power ``alpha``: 0 samples
    uniformly, and a large value gives the most likely one. Texts are not normalised, and get the
    usual leading space. Characters without a piece use byte fallback.

    A null text gives null ids and an empty text an empty list; both have 0 pieces and are lossless.
    Long texts are not truncated. Rows with the same text and key, including a null key, get the
    same ids. An empty table gives an empty result.
    """

    def encode_block(texts: pa.Array, keys: pa.Array) -> tuple:
        ids = _sample_segmentations(
            model, RaggedArray.of_bytes(texts), keys.to_numpy(), alpha
        )
        lossless = pc.equal(_decode_ids(model, ids).to_binary(), texts).fill_null(True)
        return ids.to_lists(texts.is_null()), ids.sizes, lossless

    inputs = [column(text).cast("binary"), xxhash64(lit(seed), column(key))]
    schema = "piece_ids array<int>, n_pieces long, lossless boolean"
    return with_computed_columns(docs, encode_block, inputs, schema)


def decode(df: DataFrame, model: PieceModel, ids: str = "piece_ids") -> DataFrame:
    """Add the ``decoded`` text of each list of ids.

    A null list gives null. Null ids, control ids and out-of-vocabulary ids are skipped.
    """

    def decode_block(id_lists: pa.Array) -> tuple:
        raw_ids = RaggedArray.of_lists(id_lists)
        in_vocab = (raw_ids.values >= 0) & (raw_ids.values < len(model.spellings))
        valid_ids = RaggedArray(
            raw_ids.values[in_vocab].astype(np.int64),
            sizes_to_bounds(in_vocab)[raw_ids.bounds],
        )
        return (
            pc.if_else(
                id_lists.is_valid(), _decode_ids(model, valid_ids).to_binary(), None
            ),
        )

    decoded = with_computed_columns(df, decode_block, [column(ids)], "decoded binary")
    return decoded.withColumn("decoded", col("decoded").cast("string"))


def _decode_ids(model: PieceModel, ids: RaggedArray) -> RaggedArray:
    """Decode each row of ids to bytes and strip the leading space."""
    decoded = model.spellings.take(ids.values).joined(ids.bounds)
    row_starts = decoded.bounds[:-1][decoded.sizes > 0]
    leading_spaces = row_starts[decoded.values[row_starts] == SPACE]
    bounds = decoded.bounds - np.searchsorted(leading_spaces, decoded.bounds)
    return RaggedArray(np.delete(decoded.values, leading_spaces), bounds)


def _sample_segmentations(
    model: PieceModel, texts: RaggedArray, keys: np.ndarray, alpha: float
) -> RaggedArray:
    """Sample segmentations backwards, one piece per step, vectorised over all texts' chunks."""
    if not len(texts.values):
        return texts.holding(np.empty(0, np.int32))
    non_empty = texts.sizes > 0
    data = np.insert(texts.values, texts.bounds[:-1][non_empty], SPACE)
    text_bounds = sizes_to_bounds(texts.sizes + non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joinable.take(
        data[:-1].astype(np.uint16) * 256 + data[1:]
    )
    is_boundary[text_bounds] = True
    chunks = RaggedArray(data, np.flatnonzero(is_boundary))
    distinct = chunks.to_binary().dictionary_encode()
    lattice = _run_forward_pass(model, RaggedArray.of_bytes(distinct.dictionary), alpha)

    chunks_per_text = np.diff(np.searchsorted(chunks.bounds, text_bounds))
    text_idx = np.repeat(np.arange(len(texts)), chunks_per_text)
    node = lattice.last_node[distinct.indices.to_numpy()]
    position = chunks.bounds[1:]
    piece_sizes = model.spellings.sizes
    sampled_ids = np.full(len(data), -1, np.int32)
    while len(node):
        edge = _sample_edges(
            lattice, node, uniform(keys[text_idx], position - text_bounds[text_idx])
        )
        piece = lattice.piece[edge]
        node = lattice.source[edge]
        position = position - piece_sizes[piece]
        sampled_ids[position] = piece
        active = np.flatnonzero(~is_boundary[position])
        node = node[active]
        position = position[active]
        text_idx = text_idx[active]
    starts = np.flatnonzero(sampled_ids >= 0)
    return RaggedArray(sampled_ids[starts], np.searchsorted(starts, text_bounds))


def _sample_edges(
    lattice: _Lattice, nodes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Pick an incoming edge for each node by inverse CDF sampling with its uniform draw."""
    edges = lattice.edge_bounds[nodes]
    last_edges = lattice.edge_bounds[nodes + 1] - 1
    pending = np.flatnonzero(edges < last_edges)
    while len(pending):
        draws[pending] -= lattice.share[edges[pending]]
        pending = pending[draws[pending] >= 0]
        edges[pending] += 1
        pending = pending[edges[pending] < last_edges[pending]]
    return edges


def _run_forward_pass(model: PieceModel, chunks: RaggedArray, alpha: float) -> _Lattice:
    """Build the lattice and sum the path weights into every position of every chunk.

    Nodes are ordered by their offset in the chunk, then by descending chunk length, so each step
    of the recurrence operates on a contiguous slice of the edges.
    """
    sizes = chunks.sizes
    rank = np.empty(len(sizes), np.int64)
    rank[np.argsort(-sizes)] = np.arange(len(sizes))
    layers = sizes_to_bounds(np.cumsum(np.bincount(sizes)[::-1])[::-1])
    offsets = concat_ranges(0, sizes)
    ranks = np.repeat(rank, sizes)
    node_before = layers[offsets] + ranks
    node_after = layers[offsets + 1] + ranks

    edges_by_length = _build_weighted_edges(model, chunks, alpha)
    targets = [
        node_after[starts + extra_bytes]
        for extra_bytes, (starts, _, _) in enumerate(edges_by_length)
    ]
    in_degrees = np.bincount(np.concatenate(targets), minlength=layers[-1])
    edge_bounds = sizes_to_bounds(in_degrees)
    source, piece = np.empty((2, edge_bounds[-1]), np.int32)
    log_weight = np.empty(edge_bounds[-1])
    write_pos = edge_bounds[1:].copy()
    for (starts, ids, weights), target in zip(edges_by_length, targets, strict=True):
        write_pos[target] = slots = write_pos[target] - 1
        source[slots], piece[slots], log_weight[slots] = (
            node_before[starts],
            ids,
            weights,
        )

    log_forward = np.zeros(layers[-1])
    for start, stop in zip(layers[1:-1].tolist(), layers[2:].tolist(), strict=True):
        edges = slice(edge_bounds[start], edge_bounds[stop])
        log_weight[edges] += log_forward[source[edges]]
        edge_starts = edge_bounds[start:stop] - edges.start
        log_forward[start:stop] = np.logaddexp.reduceat(log_weight[edges], edge_starts)
    edge_probs = np.exp(log_weight - np.repeat(log_forward, in_degrees))
    return _Lattice(layers[sizes] + rank, edge_bounds, source, piece, edge_probs)


def _build_weighted_edges(
    model: PieceModel, chunks: RaggedArray, alpha: float
) -> list[tuple]:
    """Return (starts, ids, log weights) by piece length. Byte fallback gives every byte an edge."""
    data = chunks.values
    edges_by_length = [
        (pos, ids, alpha * model.log_probability[ids])
        for pos, ids in model.matches(chunks)
    ]
    char_idx = np.cumsum((data & 0xC0) != 0x80)
    ids = model.byte_ids[data]
    weights = np.zeros(len(data))
    for extra_bytes, (starts, _, _) in enumerate(edges_by_length[1:4], 1):
        weights[starts[char_idx[starts] == char_idx[starts + extra_bytes]]] = (
            _DISALLOWED_LOG_PROB
        )
    starts, ids[starts], weights[starts] = edges_by_length[0]
    return [(np.arange(len(data)), ids, weights), *edges_by_length[1:]]
