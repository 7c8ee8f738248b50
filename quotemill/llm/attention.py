"""A single-layer causal self-attention network in NumPy, with manual backpropagation.

Text is split into sliding windows of `2 * stride` tokens that overlap by half. A window predicts
only its second half, so each token is scored once, with more than `stride` tokens of context where
available. A two-level hierarchical softmax (frequency class, then symbol within the class) gives
exact probabilities at a small fraction of the cost of a full-vocabulary softmax.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quotemill.llm import arrays

_WINDOWS_PER_STEP = 1_536
_MIN_STEPS_PER_EPOCH = 24
_PRODUCTS_PER_BLOCK = 1_000_000
_LOGIT_CLIP = 30.0
_WARM_UP_STEPS = 10


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions.

    The `own_symbols` most frequent subwords have dedicated weights. The rest map to
    `shared_symbols` buckets and split each bucket's probability by their training corpus counts.
    """

    stride: int = 8
    width: int = 16
    hidden: int = 16
    classes: int = 24
    own_symbols: int = 2048
    shared_symbols: int = 32


class Weights(NamedTuple):
    """Single-head weights. `query` and `from_context` absorb the key and value projections."""

    embedding: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    from_token: np.ndarray
    from_context: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class Windows(NamedTuple):
    """Input symbols, second-half targets (-1 for padding) and a start-of-text flag per window."""

    inputs: np.ndarray
    targets: np.ndarray
    opens: np.ndarray

    def rows(self, index: np.ndarray | slice) -> "Windows":
        if isinstance(index, slice):
            return Windows(*(field[index] for field in self))
        return Windows(*(field.take(index, axis=0) for field in self))


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate in place. Clipping replaces max subtraction, which is slow on short rows."""
    return np.exp(logits.clip(-_LOGIT_CLIP, _LOGIT_CLIP, out=logits), out=logits)


def _softmax(logits: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Apply a masked softmax in place. Row sums use a ones matmul, faster than broadcasting."""
    probs = _clipped_exp(logits)
    probs *= mask
    probs /= _blocked_matmul(probs, np.ones((probs.shape[1],) * 2, probs.dtype))
    return probs


def _blocked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `rows @ matrix` in blocks small enough for BLAS to multiply without repacking."""
    matrix = np.ascontiguousarray(matrix)
    product = np.empty((len(rows), matrix.shape[1]), rows.dtype)
    block_size = max(1, _PRODUCTS_PER_BLOCK // matrix.size)
    for start in range(0, len(rows), block_size):
        np.matmul(
            rows[start : start + block_size],
            matrix,
            out=product[start : start + block_size],
        )
    return product


def _softmax_forward_backward(
    states: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return one softmax level's target probabilities and, in training, the `states` gradient."""
    exp_logits = _clipped_exp(_blocked_matmul(states, weights.T))
    row_sums = exp_logits @ np.ones(len(weights), exp_logits.dtype)
    target_indices = np.arange(0, exp_logits.size, len(weights)) + targets
    target_exp = exp_logits.take(target_indices)
    if gradient is None:
        return target_exp / row_sums, None
    exp_logits.put(target_indices, target_exp - row_sums)
    # Skip normalizing `exp_logits`: dividing the narrower matrices by the row sums is equivalent.
    divisors = row_sums.repeat(states.shape[1]).reshape(states.shape)
    np.matmul(exp_logits.T, states / divisors, out=gradient)
    return target_exp / row_sums, _blocked_matmul(exp_logits, weights) / divisors


class AttentionNetwork:
    """Attention language model built from corpus token counts, with weights in one flat vector.

    The last token id serves as both the end-of-sequence and beginning-of-sequence token.
    """

    def __init__(self, counts: np.ndarray, architecture: NetworkConfig):
        self.architecture = config = architecture
        top_tokens = np.argsort(-counts, kind="stable")[
            : min(config.own_symbols, np.count_nonzero(counts))
        ]
        symbols = len(top_tokens) + np.arange(len(counts)) % config.shared_symbols
        symbols[top_tokens] = np.arange(len(top_tokens))
        self._symbol_of = np.unique(symbols, return_inverse=True)[1].astype(np.int32)
        self._mass = np.bincount(self._symbol_of, counts + 0.01)
        self._log_share = np.log((counts + 0.01) / self._mass[self._symbol_of])

        # Bin by cumulative square-root frequency, so frequent symbols fall into small classes.
        cum_sqrt_freq = np.cumulative_sum(np.sqrt(self._mass), include_initial=True)
        is_class_start = arrays.run_start_mask(
            cum_sqrt_freq[:-1] * config.classes // cum_sqrt_freq[-1]
        )
        self._class_of = (np.cumsum(is_class_start) - 1).astype(np.int16)
        self._class_bounds = np.append(np.flatnonzero(is_class_start), len(self._mass))

        distances = (
            config.stride
            + np.arange(config.stride)[:, None]
            - np.arange(2 * config.stride)
        )
        self._distances = np.maximum(distances, 0).ravel()
        is_second_half = np.arange(2 * config.stride) >= config.stride
        self._masks = np.array(
            [distances >= 0, (distances >= 0) & is_second_half], np.float32
        )

        self._shapes = [
            (len(self._mass), config.width),
            (config.width, config.width),
            (2 * config.stride,),
            (config.width, config.hidden),
            (config.width, config.hidden),
            (len(self._class_bounds) - 1, config.hidden),
            (len(self._mass), config.hidden),
        ]
        self._cuts = arrays.lengths_to_offsets([*map(math.prod, self._shapes)])
        self.size = int(self._cuts[-1])

    def _views(self, params: np.ndarray) -> Weights:
        layout = zip(pairwise(self._cuts), self._shapes)
        return Weights(
            *(params[start:end].reshape(shape) for (start, end), shape in layout)
        )

    def initial_weights(self) -> np.ndarray:
        """Return random weights whose predictions approximate the corpus unigram distribution."""
        params = np.random.default_rng(0).normal(0, 0.25, self.size).astype(np.float32)
        weights = self._views(params)
        weights.distance_bias[:] = -0.2 * np.arange(len(weights.distance_bias))
        class_mass = np.bincount(self._class_of, self._mass)
        for output_weights, priors in (
            (weights.to_class, class_mass / class_mass.sum()),
            (weights.to_symbol, self._mass / class_mass[self._class_of]),
        ):
            output_weights *= 0.1
            output_weights[:, 0] = np.log(priors)
        return params

    def windows(self, token_ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """Split texts into sliding windows whose targets cover every token in order."""
        stride = self.architecture.stride
        lengths = np.diff(offsets)
        window_offsets = arrays.lengths_to_offsets(-(-lengths // stride))
        targets = np.full(window_offsets[-1] * stride, -1, np.int32)
        targets[arrays.ranges(window_offsets[:-1] * stride, lengths)] = self._symbol_of[
            token_ids
        ]
        inputs = np.roll(targets, 1).reshape(-1, stride)
        inputs[inputs < 0] = inputs[window_offsets[:-1], 0] = self._symbol_of[-1]
        is_text_start = np.zeros(len(inputs), np.int8)
        is_text_start[window_offsets[:-1]] = 1
        window_inputs = np.hstack([np.roll(inputs, 1, axis=0), inputs])
        return Windows(window_inputs, targets.reshape(-1, stride), is_text_start)

    def predict(
        self, params: np.ndarray, batch: Windows, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Return target log probabilities. Fill a zeroed `gradient` with the NLL sum's gradient."""
        weights = self._views(params)
        stride = self.architecture.stride
        batch_size = len(batch.inputs)
        width = self.architecture.width

        embeddings = weights.embedding.take(batch.inputs, axis=0)
        current = embeddings[:, stride:].reshape(-1, width)
        queries = _blocked_matmul(current, weights.query).reshape(
            batch_size, stride, width
        )
        scores = (queries @ embeddings.mT).reshape(batch_size, -1)
        scores += weights.distance_bias[self._distances]
        mask = self._masks.take(batch.opens, axis=0).reshape(-1, 2 * stride)
        attention = _softmax(scores.reshape(mask.shape), mask).reshape(
            batch_size, stride, -1
        )
        context = (attention @ embeddings).reshape(-1, width)
        hidden = _blocked_matmul(current, weights.from_token)
        hidden += _blocked_matmul(context, weights.from_context)
        relu_mask = hidden > 0
        # The first hidden unit is fixed at 1, so the first column of output weights is the bias.
        relu_mask[:, 0] = False
        hidden *= relu_mask
        hidden[:, 0] = 1

        grads = None if gradient is None else self._views(gradient)
        log_probs, d_hidden = self._output(
            weights, hidden, batch.targets.ravel(), grads
        )
        if grads is None:
            return log_probs

        d_hidden *= relu_mask
        grads.from_token[:] = current.T @ d_hidden
        grads.from_context[:] = context.T @ d_hidden
        d_context = _blocked_matmul(d_hidden, weights.from_context.T)
        expected_d_attention = (d_context * context) @ np.ones(width, params.dtype)
        d_context = d_context.reshape(queries.shape)
        d_scores = d_context @ embeddings.mT
        d_scores -= expected_d_attention.reshape(batch_size, stride, 1)
        d_scores *= attention
        grads.distance_bias[:] = np.bincount(
            self._distances, d_scores.sum(axis=0).ravel()
        )
        d_queries = (d_scores @ embeddings).reshape(-1, width)
        grads.query[:] = current.T @ d_queries
        d_embeddings = np.hstack([attention, d_scores]).mT @ np.hstack(
            [d_context, queries]
        )
        d_current = _blocked_matmul(d_hidden, weights.from_token.T)
        d_current += _blocked_matmul(d_queries, weights.query.T)
        d_embeddings[:, stride:] += d_current.reshape(queries.shape)
        symbols = batch.inputs.ravel().astype(np.intp)
        # View the gradients as complex numbers to accumulate two columns per scatter-add.
        complex_dtype = np.promote_types(params.dtype.name, np.complex64)
        for column, values in zip(
            grads.embedding.view(complex_dtype).T, d_embeddings.view(complex_dtype).T
        ):
            np.add.at(column, symbols, values.T.ravel())
        return log_probs

    def _output(
        self,
        weights: Weights,
        hidden: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        valid_indices = np.flatnonzero(targets >= 0)
        order = np.argsort(self._class_of[targets[valid_indices]], kind="stable")
        states = hidden.take(valid_indices[order], axis=0)
        symbols = targets[valid_indices[order]]
        classes = self._class_of[symbols]
        class_probs, d_states = _softmax_forward_backward(
            states, weights.to_class, classes, grads and grads.to_class
        )
        symbol_probs = np.empty_like(class_probs)
        class_offsets = classes.searchsorted(
            np.arange(len(self._class_bounds))
        ).tolist()
        for (start, end), (low, high) in zip(
            pairwise(class_offsets), pairwise(self._class_bounds.tolist())
        ):
            symbol_probs[start:end], d_symbol_states = _softmax_forward_backward(
                states[start:end],
                weights.to_symbol[low:high],
                symbols[start:end] - low,
                grads and grads.to_symbol[low:high],
            )
            if grads:
                d_states[start:end] += d_symbol_states
        log_probs = np.empty_like(symbol_probs)
        log_probs[order] = np.log(class_probs) + np.log(symbol_probs)
        if not grads:
            return log_probs, None
        d_hidden = np.zeros_like(hidden)
        d_hidden[valid_indices[order]] = d_states
        return log_probs, d_hidden

    def score(
        self, params: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token given the preceding tokens."""
        windows = self.windows(token_ids, offsets)
        batch_log_probs = [
            self.predict(params, windows.rows(slice(start, start + _WINDOWS_PER_STEP)))
            for start in range(0, len(windows.inputs), _WINDOWS_PER_STEP)
        ]
        return np.concatenate(batch_log_probs) + self._log_share[token_ids]

    def train(
        self,
        params: np.ndarray,
        chunks: Iterable[Windows],
        learning_rate: float,
        epochs: int,
    ) -> tuple[np.ndarray, int]:
        """Run Adam on shuffled mini-batches. Return the updated weights and input window count."""
        params = params.copy()
        rng = np.random.default_rng(0)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        steps = total_windows = 0
        for windows in chunks:
            num_windows = len(windows.inputs)
            total_windows += num_windows
            order = np.concatenate(
                [rng.permutation(num_windows) for _ in range(epochs)]
            )
            num_batches = max(
                math.ceil(num_windows / _WINDOWS_PER_STEP),
                min(num_windows, _MIN_STEPS_PER_EPOCH),
            )
            for batch_indices in np.array_split(order, epochs * num_batches):
                gradient = np.zeros_like(params)
                self.predict(params, windows.rows(batch_indices), gradient)
                # Keeps the moments of unused symbols from decaying into slow subnormal numbers.
                gradient += 1e-12
                steps += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                bias_correction = math.sqrt(1 - 0.99**steps) / (1 - 0.9**steps)
                step_size = (
                    learning_rate * bias_correction * min(1, steps / _WARM_UP_STEPS)
                )
                params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
        return params, total_windows
