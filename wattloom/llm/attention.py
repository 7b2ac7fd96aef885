"""A small causal self-attention model over subword ids, with backpropagation, in NumPy.

A single attention layer encodes a window of subwords and predicts the next one with a two-level
hierarchical softmax: first its *class*, then the member of that class (Goodman, 2001). Classes are
corpus frequency bins, with more frequent subwords in smaller classes. This gives an exact
distribution over the whole vocabulary at the cost of two small softmaxes. Both are weighted by
corpus frequency, so an untrained model equals the unigram model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple

import numpy as np

from wattloom.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges

# Bound on exponents, so softmax fits in float32 without subtracting the maximum logit.
_EXPONENT_LIMIT = 40.0
_SCORING_WINDOWS = 256
# Converts exponents to base 2, since exp2 is much faster than exp.
_LOG2_E = float(np.log2(np.e))
# BLAS multiplies up to about this many rows directly; larger matrices are repacked first.
_PANEL_ROWS = 512


@dataclass(frozen=True)
class ModelArchitecture:
    """Model dimensions. Scoring windows span ``context`` subwords and advance by ``stride``.

    The ``own_vectors`` most frequent subwords have dedicated input and output embeddings. The
    other members of a class share one pair and split its probability in proportion to frequency.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    classes: int = 32
    own_vectors: int = 4_096


class WindowBatch(NamedTuple):
    """Input ids, target ids, loss mask and source text indices for a batch of windows."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    owners: np.ndarray


def windows(
    texts: RaggedArray,
    context: int,
    stride: int,
    batch: int,
    rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows in which each id is an unmasked target exactly once.

    Each text must end with the end-of-text id. After a text's first window, the first
    ``context - stride`` positions only provide context. Each text is preceded by another text's
    end-of-text id, and any ids that follow it are hidden by the causal mask.
    """
    overlap = context - stride
    positions = np.arange(context)
    window_counts = np.maximum(-(-(texts.sizes - overlap) // stride), 1)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_indices = concat_ranges(0, window_counts)
    # When not shuffling, group first windows together so most batches can skip the overlap.
    order = (
        rng.permutation(len(text_indices))
        if rng
        else np.argsort(window_indices > 0, kind="stable")
    )
    text_indices = text_indices[order]
    window_indices = window_indices[order]
    starts = texts.bounds[text_indices] + window_indices * stride
    skipped = (window_indices > 0) * overlap
    remaining = texts.bounds[text_indices + 1] - starts
    padded = np.pad(texts.values, (1, context), constant_values=texts.values[-1])
    offsets = np.arange(context + 1)
    for batch_start in range(0, len(text_indices), batch):
        batch_slice = slice(batch_start, batch_start + batch)
        ids = padded.take(starts[batch_slice, None] + offsets).astype(np.intp)
        loss_mask = (positions >= skipped[batch_slice, None]) & (
            positions < remaining[batch_slice, None]
        )
        yield WindowBatch(ids[:, :-1], ids[:, 1:], loss_mask, text_indices[batch_slice])


class _Activations(NamedTuple):
    rows: np.ndarray
    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    raised: np.ndarray
    totals: np.ndarray


class _WithinClassSoftmax(NamedTuple):
    """Activations of the within-class softmax, with targets sorted by class using ``order``.

    ``raised`` holds the flattened exponentiated logits, and ``cells`` indexes each target's own
    entry. ``blocks`` has one tuple per class in the batch: its target slice, its member slice, and
    a matrix view of its part of ``raised``.
    """

    order: np.ndarray
    hidden: np.ndarray
    raised: np.ndarray
    cells: np.ndarray
    totals: np.ndarray
    blocks: list[tuple[slice, slice, np.ndarray]]


class AttentionModel:
    """Attention model with one flat ``weights`` vector, trained per task and averaged by Spark."""

    def __init__(
        self,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        shape: ModelArchitecture,
        seed: int,
    ):
        """Initialize the model from each subword's corpus count and word-start flag."""
        self.shape = shape
        frequency = (counts + 0.1) / (counts + 0.1).sum()
        self.class_of = _assign_frequency_classes(
            frequency, is_word_start, shape.classes
        )
        prior = np.bincount(self.class_of, frequency, shape.classes)
        self.class_prior = prior.astype(np.float32)
        self.log_frequency = np.log(frequency)
        frequent_ids = np.argsort(-counts, kind="stable")[: shape.own_vectors]
        frequency_ranks = np.zeros(len(counts), np.intp)
        frequency_ranks[frequent_ids] = (1 + np.arange(len(frequent_ids))) * (
            counts[frequent_ids] > 0
        )
        # Store each class's vectors contiguously, so its softmax is a single matrix product.
        keys, self.row_of = np.unique(
            self.class_of * (len(frequent_ids) + 1) + frequency_ranks,
            return_inverse=True,
        )
        row_classes = keys // (len(frequent_ids) + 1)
        self._class_sizes = np.bincount(row_classes, minlength=shape.classes)
        self._members = _sizes_to_slices(self._class_sizes)
        self._member_of = (
            self.row_of - sizes_to_bounds(self._class_sizes)[self.class_of]
        )
        row_prior = np.bincount(self.row_of, frequency) / prior[row_classes]
        self.row_prior = row_prior.astype(np.float32)

        num_rows, width = len(keys), shape.width
        self._shapes = [
            (num_rows, width),
            (shape.context, width),
            (width, width),
            (width, width),
            (width, shape.classes),
            (num_rows, width),
        ]
        self._bounds = sizes_to_bounds(np.prod(self._shapes, axis=1)).tolist()
        self._mask = np.tri(shape.context, dtype=np.float32)
        # Small scores keep attention near uniform until the other weights learn to use its output.
        self._scale = 0.25 / width
        rng = np.random.default_rng(seed)
        self.weights = rng.normal(0, 0.2, self._bounds[-1]).astype(np.float32)
        self.output_weights()[:] = 0

    def layers(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return views of the embedding, position, query, value, class and member matrices."""
        spans = zip(self._bounds, self._bounds[1:], self._shapes)
        return [vector[start:stop].reshape(shape) for start, stop, shape in spans]

    def output_weights(self) -> np.ndarray:
        """Return a view of the weights of both softmax layers."""
        return self.weights[self._bounds[-3] :]

    def log_probabilities(self, batch: WindowBatch, start: int = 0) -> np.ndarray:
        """Return each target's conditional natural log probability, from position ``start`` on."""
        activations = self._forward(batch.inputs, start)
        targets = batch.targets[:, start:].ravel()
        _, logit_indices = self._target_cells(targets)
        member_softmax = self._choose_members(activations.hidden, targets)
        log_ratios = np.log(activations.raised.take(logit_indices) / activations.totals)
        log_ratios[member_softmax.order] += np.log(
            member_softmax.raised.take(member_softmax.cells) / member_softmax.totals
        )
        log_probs = log_ratios + self.log_frequency.take(targets)
        return log_probs.reshape(len(batch.targets), -1)

    def score(self, texts: RaggedArray) -> np.ndarray:
        """Return the total natural log probability of each text."""
        totals = np.zeros(len(texts))
        for batch in windows(
            texts, self.shape.context, self.shape.stride, _SCORING_WINDOWS
        ):
            start = int(batch.counted.any(axis=0).argmax())
            log_probs = self.log_probabilities(batch, start)
            window_totals = np.einsum("wt,wt->w", log_probs, batch.counted[:, start:])
            np.add.at(totals, batch.owners, window_totals)
        return totals

    def gradient(self, batch: WindowBatch) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over the unmasked targets."""
        _, _, query, value, output, _ = self.layers(self.weights)
        gradient = np.zeros_like(self.weights)
        d_embeddings, d_positions, d_query, d_value, d_output, d_members = self.layers(
            gradient
        )
        activations = self._forward(batch.inputs)
        batched_shape = activations.embedded.shape
        flat_shape = activations.hidden.shape

        # The logit gradient is ``raised`` scaled by ``factors`` per row and the prior per column.
        classes, logit_indices = self._target_cells(batch.targets)
        np.subtract.at(
            activations.raised.ravel(),
            logit_indices,
            activations.totals / self.class_prior.take(classes),
        )
        loss_weights = batch.counted.ravel().astype(self.weights.dtype) / int(
            batch.counted.sum()
        )
        factors = np.repeat(
            loss_weights / activations.totals, self.shape.width
        ).reshape(flat_shape)
        d_output[:] = (
            _panel_transpose_matmul(activations.hidden * factors, activations.raised)
            * self.class_prior
        )
        d_sum = _panel_matmul(activations.raised, (output * self.class_prior).T)
        d_sum *= factors
        d_sum += self._member_errors(
            activations.hidden, batch.targets.ravel(), loss_weights, d_members
        )
        d_sum *= 1 - activations.hidden * activations.hidden

        d_value[:] = _panel_transpose_matmul(activations.attended, d_sum)
        d_attended = _panel_matmul(d_sum, value.T).reshape(batched_shape)
        d_scores = d_attended @ activations.keys
        d_scores -= self._row_sums(d_scores * activations.attention)
        d_scores *= activations.attention
        d_queries = (d_scores @ activations.embedded).reshape(flat_shape)
        d_query[:] = (
            _panel_transpose_matmul(activations.embedded.reshape(flat_shape), d_queries)
            * self._scale
        )

        d_sum += _panel_matmul(d_queries, query.T * self._scale)
        d_embedded = d_sum.reshape(batched_shape)
        d_embedded += activations.attention.mT @ d_attended
        d_embedded += d_scores.mT @ activations.queries
        d_positions[:] = d_embedded.sum(axis=0)
        # View as complex numbers so each scatter-add updates two coordinates at once.
        complex_dtype = np.result_type(d_sum, 1j)
        for totals, updates in zip(
            d_embeddings.view(complex_dtype).T, d_sum.view(complex_dtype).T, strict=True
        ):
            np.add.at(totals, activations.rows, updates)
        return gradient

    def _member_errors(
        self,
        hidden: np.ndarray,
        targets: np.ndarray,
        loss_weights: np.ndarray,
        d_vectors: np.ndarray,
    ) -> np.ndarray:
        """Write the within-class gradient to ``d_vectors`` and return the hidden state gradient."""
        member_softmax = self._choose_members(hidden, targets)
        vectors = self.layers(self.weights)[-1]
        priors = self.row_prior.take(
            self.row_of.take(targets.take(member_softmax.order))
        )
        np.subtract.at(
            member_softmax.raised, member_softmax.cells, member_softmax.totals / priors
        )
        factors = loss_weights.take(member_softmax.order) / member_softmax.totals
        factors = np.repeat(factors, self.shape.width).reshape(hidden.shape)
        scaled_hidden = member_softmax.hidden * factors
        weighted_vectors = vectors * self.row_prior[:, None]
        d_hidden = np.empty_like(hidden)
        for target_slice, member_slice, block in member_softmax.blocks:
            block.T.dot(scaled_hidden[target_slice], out=d_vectors[member_slice])
            block.dot(weighted_vectors[member_slice], out=d_hidden[target_slice])
        d_vectors *= self.row_prior[:, None]
        d_hidden *= factors
        inverse_order = np.empty_like(member_softmax.order)
        inverse_order[member_softmax.order] = np.arange(len(inverse_order))
        return d_hidden.take(inverse_order, axis=0)

    def _choose_members(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> _WithinClassSoftmax:
        classes = self.class_of.take(targets)
        sizes = self._class_sizes
        order = np.argsort(
            classes.astype(np.min_scalar_type(len(sizes))), kind="stable"
        )
        hidden = hidden.take(order, axis=0)
        counts = np.bincount(classes, minlength=len(sizes))
        starts = sizes_to_bounds(sizes.repeat(counts))
        exp_logits = np.empty(starts[-1], hidden.dtype)
        normalizers = np.empty(len(order), hidden.dtype)
        spans = zip(
            _sizes_to_slices(counts),
            self._members,
            _sizes_to_slices(counts * sizes),
            strict=True,
        )
        blocks = [
            (
                target_slice,
                member_slice,
                exp_logits[logit_slice].reshape(
                    target_slice.stop - target_slice.start, -1
                ),
            )
            for target_slice, member_slice, logit_slice in spans
            if target_slice.stop > target_slice.start
        ]
        # BLAS multiplies small matrices fastest if neither is transposed.
        vectors = np.multiply(self.layers(self.weights)[-1].T, _LOG2_E, order="C")
        for target_slice, member_slice, block in blocks:
            np.matmul(hidden[target_slice], vectors[:, member_slice], out=block)
        np.exp2(exp_logits, out=exp_logits)
        for target_slice, member_slice, block in blocks:
            block.dot(self.row_prior[member_slice], out=normalizers[target_slice])
        logit_indices = starts[:-1] + self._member_of.take(targets).take(order)
        return _WithinClassSoftmax(
            order, hidden, exp_logits, logit_indices, normalizers, blocks
        )

    def _forward(self, inputs: np.ndarray, start: int = 0) -> _Activations:
        embeddings, positions, query, value, output, _ = self.layers(self.weights)
        rows = self.row_of.take(inputs).ravel()
        width = self.shape.width
        embedded = embeddings.take(rows, axis=0).reshape(*inputs.shape, width)
        embedded += positions
        flat_embedded = embedded[:, start:].reshape(-1, width)
        # With a single head, the key projection can be absorbed into the query matrix.
        keys = np.ascontiguousarray(embedded.mT)
        queries = _panel_matmul(flat_embedded, query * self._scale).reshape(
            len(inputs), -1, width
        )
        attention = queries @ keys
        attention *= _LOG2_E
        np.exp2(
            attention.clip(-_EXPONENT_LIMIT, _EXPONENT_LIMIT, out=attention),
            out=attention,
        )
        attention *= self._mask[start:]
        attention /= self._row_sums(attention)

        attended = (attention @ embedded).reshape(-1, width)
        hidden = _panel_matmul(attended, value)
        hidden += flat_embedded
        exp_logits = _panel_matmul(np.tanh(hidden, out=hidden), output * _LOG2_E)
        normalizers = np.exp2(exp_logits, out=exp_logits) @ self.class_prior
        return _Activations(
            rows,
            embedded,
            keys,
            queries,
            attention,
            attended,
            hidden,
            exp_logits,
            normalizers,
        )

    def _row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the row sums of the attention weights, broadcast to the input shape."""
        by_row = weights.reshape(-1, self.shape.context)
        return _panel_matmul(by_row, np.ones_like(self._mask)).reshape(weights.shape)

    def _target_cells(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's class and its index in the flattened class logits."""
        classes = self.class_of.take(targets).ravel()
        return classes, np.arange(targets.size) * self.shape.classes + classes


def _sizes_to_slices(sizes: np.ndarray) -> list[slice]:
    """Return consecutive slices of the given sizes."""
    return [*starmap(slice, pairwise(accumulate(sizes.tolist(), initial=0)))]


def _split_into_panels(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, math.gcd(len(rows), _PANEL_ROWS), rows.shape[1])


def _panel_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` in row panels."""
    return (_split_into_panels(rows) @ np.ascontiguousarray(matrix)).reshape(
        len(rows), -1
    )


def _panel_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in row panels."""
    return (_split_into_panels(left).mT @ _split_into_panels(right)).sum(axis=0)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the model's weights in place."""

    def __init__(self, model: AttentionModel, rate: float):
        self.model, self.rate, self.steps = model, rate, 0
        self.mean, self.square = np.zeros((2, len(model.weights)), np.float32)

    def step(self, batch: WindowBatch) -> None:
        # The epsilon keeps the moments of unused weights from decaying into slow subnormal numbers.
        gradient = self.model.gradient(batch)
        gradient += np.float32(1e-15)
        self.steps += 1
        # Moments are stored as decayed sums; their factors of 0.1 and 0.01 cancel in the update.
        self.mean *= 0.9
        self.mean += gradient
        self.square *= 0.99
        self.square += np.square(gradient, out=gradient)
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        update = np.sqrt(self.square, out=gradient)
        update += 1e-6
        np.divide(self.mean, update, out=update)
        update *= step_size / (1 + self.steps / 100) ** 0.5
        self.model.weights -= update
        output_weights = self.model.output_weights()
        limit = _EXPONENT_LIMIT / self.model.shape.width
        output_weights.clip(-limit, limit, out=output_weights)


def _assign_frequency_classes(
    frequency: np.ndarray, is_word_start: np.ndarray, num_classes: int
) -> np.ndarray:
    """Bin subwords by frequency, using half the classes for word starts and half for the rest.

    Within each half, classes have roughly equal sums of square-root frequencies. This minimizes
    the expected size of a target's class, and so the cost of the within-class softmax. Unseen
    subwords have zero weight.
    """
    class_of = np.zeros(len(frequency), np.intp)
    mass = np.sqrt(frequency - frequency.min())
    mass = mass if mass.any() else frequency
    for word_start_flag, class_ids in zip(
        (True, False), np.array_split(np.arange(num_classes), 2), strict=True
    ):
        remaining = np.flatnonzero(is_word_start == word_start_flag)
        remaining = remaining[np.argsort(-frequency[remaining], kind="stable")]
        for num_assigned, class_id in enumerate(class_ids):
            class_of[remaining] = class_id
            midpoints = np.cumsum(mass[remaining]) - mass[remaining] / 2
            target_mass = mass[remaining].sum() / (len(class_ids) - num_assigned)
            remaining = remaining[max(1, np.searchsorted(midpoints, target_mass)) :]
    return class_of
