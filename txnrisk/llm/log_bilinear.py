"""A NumPy log-bilinear language model trained with noise-contrastive estimation (NCE).

The model and training follow Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language
Models" (2012): the predicted embedding is a position-weighted sum of the context token embeddings, and a symbol's
score is the dot product of that prediction with the symbol's output embedding, plus a bias.
"""

from dataclasses import dataclass

import numpy as np

# Number of tokens that share one set of noise samples, so the noise can be scored with matrix multiplications.
NOISE_GROUP = 64

# Batch sizes for predictions and full-vocabulary scores, which bound their memory use regardless of text length.
_PREDICTION_BATCH_ROWS = 16_384
_SOFTMAX_ROWS = 256


@dataclass
class LogBilinear:
    """P(symbol | context) is proportional to `unigram[symbol] * exp(prediction @ outputs[symbol] + bias[symbol])`."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    unigram: np.ndarray

    @classmethod
    def untrained(
        cls, input_vocab_size: int, unigram: np.ndarray, context: int, dimensions: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the `unigram` distribution for every context."""
        inputs = (
            np.random.default_rng(0)
            .normal(0, 0.1, (input_vocab_size, dimensions))
            .astype(np.float32)
        )
        outputs = np.zeros((len(unigram), dimensions), np.float32)
        bias = np.zeros(len(unigram), np.float32)
        return cls(
            inputs, np.ones((context, dimensions), np.float32), outputs, bias, unigram
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.positions, self.outputs, self.bias]

    def flattened(self) -> np.ndarray:
        return np.concatenate([weights.ravel() for weights in self.weights])

    def with_weights(self, flat_weights: np.ndarray) -> "LogBilinear":
        parts = np.split(
            flat_weights.astype(np.float32),
            np.cumsum([weights.size for weights in self.weights])[:-1],
        )
        reshaped = (
            new.reshape(old.shape) for new, old in zip(parts, self.weights, strict=True)
        )
        return LogBilinear(*reshaped, self.unigram)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol, normalised over the full vocabulary."""
        batches = (
            slice(start, start + _PREDICTION_BATCH_ROWS)
            for start in range(0, len(symbols), _PREDICTION_BATCH_ROWS)
        )
        return np.concatenate(
            [
                self._log_probabilities(contexts[:, batch], symbols[batch])
                for batch in batches
            ]
        )

    def _log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        predictions = np.einsum(
            "ctd,cd->td", self.inputs.take(contexts, axis=0), self.positions
        )
        prior = self.unigram * np.exp(self.bias, dtype=np.float64)
        outputs_transposed = self.outputs.T.copy()
        denominators = np.empty(len(symbols), np.float32)
        prior_float32 = prior.astype(np.float32)
        for start in range(0, len(symbols), _SOFTMAX_ROWS):
            scores = predictions[start : start + _SOFTMAX_ROWS] @ outputs_transposed
            denominators[start : start + _SOFTMAX_ROWS] = (
                np.exp(scores, out=scores) @ prior_float32
            )
        return np.einsum(
            "td,td->t", predictions, self.outputs.take(symbols, axis=0)
        ) + np.log(prior[symbols] / denominators)

    def gradients(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the NCE loss. `noise` has one row of samples per token group.

        The noise is sampled from `unigram`, which therefore cancels out of the log odds of target versus noise.
        """
        (num_groups, num_samples), dimensions = noise.shape, self.outputs.shape[1]
        context_vectors = self.inputs.take(contexts, axis=0)
        target_vectors = self.outputs.take(symbols, axis=0)
        noise_vectors = self.outputs[noise]
        predictions = np.einsum("ctd,cd->td", context_vectors, self.positions)
        grouped = predictions.reshape(num_groups, -1, dimensions)
        logit_bias = self.bias - np.float32(np.log(num_samples))

        target_errors = (
            _sigmoid(
                np.einsum("td,td->t", predictions, target_vectors) + logit_bias[symbols]
            )
            - 1
        )
        noise_errors = _sigmoid(
            noise_vectors @ grouped.mT + logit_bias[noise][:, :, None]
        )
        prediction_grad = target_errors[:, None] * target_vectors + (
            noise_errors.mT @ noise_vectors
        ).reshape(-1, dimensions)

        input_grad = np.zeros_like(self.inputs)
        output_grad = np.zeros_like(self.outputs)
        for context, position_weights in zip(contexts, self.positions, strict=True):
            _add_rows(input_grad, context, prediction_grad * position_weights)
        _add_rows(output_grad, symbols, target_errors[:, None] * predictions)
        _add_rows(output_grad, noise.ravel(), noise_errors @ grouped)
        bias_grad = np.bincount(
            np.append(symbols, noise),
            np.append(target_errors, noise_errors.sum(axis=2)),
            len(self.bias),
        )
        return [
            input_grad,
            np.einsum("ctd,td->cd", context_vectors, prediction_grad),
            output_grad,
            bias_grad.astype(np.float32),
        ]


class Trainer:
    """Trains a copy of a model with Adagrad."""

    def __init__(
        self,
        start: LogBilinear,
        learning_rate: float,
        num_noise_samples: int,
        batch_tokens: int,
        seed: int,
    ):
        self.model = start.with_weights(start.flattened())
        self._rate = np.float32(learning_rate)
        self._draws = num_noise_samples
        self._batch = batch_tokens
        self._squares = [np.ones_like(weights) for weights in self.model.weights]
        self._random = np.random.default_rng(seed)
        self._noise_bounds = np.cumsum(start.unigram)[:-1]

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Train for one epoch over the shuffled tokens."""
        for indices in np.array_split(
            self._random.permutation(len(symbols)), -(-len(symbols) // self._batch)
        ):
            num_groups = -(-len(indices) // NOISE_GROUP)
            indices = np.resize(indices, num_groups * NOISE_GROUP)
            noise = np.searchsorted(
                self._noise_bounds,
                self._random.random((num_groups, self._draws)),
                "right",
            )
            gradients = self.model.gradients(
                contexts.take(indices, axis=1), symbols[indices], noise
            )
            for weights, sum_squares, gradient in zip(
                self.model.weights, self._squares, gradients, strict=True
            ):
                sum_squares += gradient * gradient
                gradient /= np.sqrt(sum_squares)
                gradient *= self._rate
                weights -= gradient


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _add_rows(matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    # `add.at` is much faster on 1D arrays than on 2D arrays.
    flat_indices = (row_indices * matrix.shape[1])[:, None] + np.arange(matrix.shape[1])
    np.add.at(matrix.ravel(), flat_indices.ravel(), values.ravel())
