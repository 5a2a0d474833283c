"""A small neural network that predicts a token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a two-level hierarchical
softmax, first over frequency classes and then over the tokens in one class (Goodman, 2001; Mikolov et al., 2011), which
gives properly normalised probabilities at a fraction of the cost of a full softmax.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

from barframe.llm.kernels import ragged

_SCORING_BATCH = 1 << 14
_MAX_TRAINING_BATCH = 4096
_MIN_STEPS = 64


class Weights(NamedTuple):
    """Per-layer views into a flat parameter vector."""

    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    tokens: np.ndarray
    token_bias: np.ndarray


class WindowNetwork:
    """Network architecture, given token ``counts`` in descending order and ``radius`` context tokens on each side."""

    def __init__(
        self, counts: np.ndarray, radius: int, embedding_size: int, hidden_size: int
    ) -> None:
        self.radius, self._counts = radius, counts + 1.0
        vocab_size = len(counts)
        cumulative_mass = np.cumsum(np.sqrt(self._counts))
        thresholds = np.linspace(
            0, cumulative_mass[-1], math.ceil(math.sqrt(vocab_size / 2)), endpoint=False
        )
        self._class_offsets = np.unique(
            np.append(np.searchsorted(cumulative_mass, thresholds), vocab_size)
        )
        self._class_of = ragged.owners(np.diff(self._class_offsets)).astype(np.uint16)
        n_classes = len(self._class_offsets) - 1
        # The last embedding is the padding token, used for positions beyond either end of a text.
        self._shapes = [
            (vocab_size + 1, embedding_size),
            (2 * radius * embedding_size, hidden_size),
            (hidden_size,),
            (n_classes, hidden_size),
            (n_classes, 1),
            (vocab_size, hidden_size),
            (vocab_size, 1),
        ]
        self._bounds = ragged.lengths_to_offsets(
            [math.prod(shape) for shape in self._shapes]
        )

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return parameters initialised so that the network predicts the unigram distribution."""
        parameters = np.zeros(self._bounds[-1], np.float32)
        rng = np.random.default_rng(seed)
        weights = self._views(parameters)
        weights.embedding[:] = rng.normal(0, 0.1, weights.embedding.shape)
        weights.hidden[:] = rng.normal(
            0, len(weights.hidden) ** -0.5, weights.hidden.shape
        )
        weights.hidden_bias[:] = 0.1
        weights.class_bias[:, 0] = np.log(
            ragged.segment_sums(self._counts, self._class_offsets)
        )
        weights.token_bias[:, 0] = np.log(self._counts)
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each token's log-probability given its context. ``lengths`` holds the token count of each text."""
        weights, (padded, positions) = self._views(parameters), self._pad(
            tokens, lengths
        )
        log_probs = np.empty(len(tokens), np.float32)
        for start in range(0, len(tokens), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            log_probs[batch] = self._predict(weights, padded, positions[batch])
        return log_probs

    def gradient(
        self, parameters: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative sum of :meth:`log_probabilities`."""
        gradient = np.zeros_like(parameters)
        self._predict(
            self._views(parameters), *self._pad(tokens, lengths), self._views(gradient)
        )
        return gradient

    def train(
        self,
        optimiser: "Adagrad",
        tokens: np.ndarray,
        lengths: np.ndarray,
        masked_indices: np.ndarray,
    ) -> None:
        """Train in mini-batches to predict the tokens at ``masked_indices``, in the given order."""
        padded, positions = self._pad(tokens, lengths)
        gradient = np.zeros_like(optimiser.parameters)
        weights = self._views(optimiser.parameters)
        gradients = self._views(gradient)
        batch_size = int(
            np.clip(len(masked_indices) // _MIN_STEPS, 256, _MAX_TRAINING_BATCH)
        )
        for start in range(0, len(masked_indices), batch_size):
            gradient[:] = 0
            self._predict(
                weights,
                padded,
                positions[masked_indices[start : start + batch_size]],
                gradients,
            )
            optimiser.step(gradient)

    def _views(self, parameters: np.ndarray) -> Weights:
        return Weights(
            *map(np.reshape, np.split(parameters, self._bounds[1:-1]), self._shapes)
        )

    def _pad(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Surround each text with ``radius`` padding tokens. Return the padded array and each token's position in it."""
        positions = np.arange(len(tokens)) + self.radius * (ragged.owners(lengths) + 1)
        padded = np.full(
            len(tokens) + self.radius * (len(lengths) + 1), len(self._counts)
        )
        padded[positions] = tokens
        return padded, positions

    def _predict(
        self,
        weights: Weights,
        padded: np.ndarray,
        positions: np.ndarray,
        gradients: Weights | None = None,
    ) -> np.ndarray:
        """Return the log-probabilities of the tokens at ``positions``, adding the loss gradient to ``gradients`` if given."""
        class_order = np.argsort(self._class_of[padded[positions]], kind="stable")
        positions = positions[class_order]
        targets = padded[positions]
        classes = self._class_of[targets]
        context = padded[
            positions[:, None]
            + np.delete(np.arange(-self.radius, self.radius + 1), self.radius)
        ]
        inputs = weights.embedding.take(context, axis=0).reshape(len(positions), -1)
        hidden = inputs @ weights.hidden
        hidden += weights.hidden_bias
        np.maximum(hidden, 0, out=hidden)

        log_probs, logit_grads = _softmax(
            weights.classes, weights.class_bias, hidden, classes, gradients is not None
        )
        if gradients:
            gradients.classes[:] += logit_grads @ hidden
            gradients.class_bias[:] += logit_grads.sum(axis=1, keepdims=True)
            hidden_grads = logit_grads.T @ weights.classes
        row_offsets = ragged.lengths_to_offsets(np.bincount(classes)).tolist()
        for (start, stop), (class_start, class_stop) in zip(
            *map(itertools.pairwise, (row_offsets, self._class_offsets.tolist()))
        ):
            if start == stop or class_stop - class_start == 1:
                continue
            rows = slice(start, stop)
            class_tokens = slice(class_start, class_stop)
            layer = weights.tokens[class_tokens], weights.token_bias[class_tokens]
            token_log_probs, logit_grads = _softmax(
                *layer, hidden[rows], targets[rows] - class_start, gradients is not None
            )
            log_probs[rows] += token_log_probs
            if gradients:
                gradients.tokens[class_tokens] += logit_grads @ hidden[rows]
                gradients.token_bias[class_tokens] += logit_grads.sum(
                    axis=1, keepdims=True
                )
                hidden_grads[rows] += logit_grads.T @ weights.tokens[class_tokens]

        if gradients:
            hidden_grads *= hidden > 0
            gradients.hidden[:] += inputs.T @ hidden_grads
            gradients.hidden_bias[:] += hidden_grads.sum(axis=0)
            embedding_size = weights.embedding.shape[1]
            flat_indices = (
                context[..., None] * embedding_size + np.arange(embedding_size)
            ).ravel()
            np.add.at(
                gradients.embedding.reshape(-1),
                flat_indices,
                (hidden_grads @ weights.hidden.T).ravel(),
            )
        result = np.empty_like(log_probs)
        result[class_order] = log_probs
        return result


class Adagrad:
    """Adagrad optimiser. Updates a copy of ``parameters``, with step sizes that shrink as squared gradients accumulate."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self.parameters = parameters.copy()
        self._learning_rate = learning_rate
        self._squares = np.ones_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._squares += gradient * gradient
        self.parameters -= self._learning_rate * gradient / np.sqrt(self._squares)


def _softmax(
    weights: np.ndarray,
    bias: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    compute_grads: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log-probability and, optionally, the loss gradient of the logits (one column per input row)."""
    logits = weights @ hidden.T
    logits += bias
    logits -= logits.max(axis=0)
    target_indices = targets, np.arange(len(targets))
    target_logits = logits[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grads:
        logits /= sum_exp
        logits[target_indices] -= 1
    return target_logits - np.log(sum_exp), logits if compute_grads else None
