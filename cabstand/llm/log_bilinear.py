"""A log-bilinear language model (Mnih and Hinton, 2007) with a class-factored softmax.

The context embeddings are linearly projected to a predicted embedding. A symbol's logit is the dot
product of that prediction with its own embedding, plus its log prior. Training uses
noise-contrastive estimation (NCE), which needs no normalising constant. Scoring normalises exactly,
first over classes and then over the symbols within one class, using two small matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cabstand.llm.text import lengths_to_parent_indices

_NOISE_DRAWS = 8
_TOKENS_SHARING_NOISE = 32
_TOKENS_PER_STEP = 4096


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. `prior` holds unigram probabilities in roughly descending order.

    Symbol `s` belongs to class `floor(sqrt(s))`, so frequent symbols are in small classes. `table`
    has one row per symbol, one for start-of-text padding and one per class, followed by the
    projection matrix. A prediction's last entry is fixed at 1, so the last column acts as a bias.
    """

    prior: np.ndarray
    context: int
    table: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, width: int, seed: int
    ) -> LogBilinear:
        """Randomly initialise a model whose output is close to `prior`. `width` must be even."""
        num_rows = len(prior) + 1 + int(np.sqrt(len(prior) - 1)) + 1 + context * width
        table = (
            np.random.default_rng(seed)
            .normal(0, 0.1, (num_rows, width))
            .astype(np.float32)
        )
        table[:, -1] = 0
        return cls(prior, context, table)

    def contexts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the preceding context window for each symbol in a batch of concatenated texts."""
        indices = (
            np.arange(len(symbols))
            + (lengths_to_parent_indices(lengths) + 1) * self.context
        )
        padded = np.full(
            len(symbols) + len(lengths) * self.context, len(self.prior), np.int32
        )
        padded[indices] = symbols
        return np.column_stack(
            [padded[indices - 1 - lag] for lag in range(self.context)]
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its context."""
        class_of = self._class_of()
        class_prior = np.bincount(class_of, self.prior)
        output_weights = self.table[: len(self.prior) + 1 + len(class_prior)].copy()
        output_weights[:, -1] += np.log(np.concatenate([self.prior, [1], class_prior]))

        order = np.argsort(class_of[symbols].astype(np.uint16), kind="stable")
        contexts = contexts.take(order, axis=0)
        symbols = symbols[order]
        logp = np.empty(len(order))
        bounds = np.searchsorted(class_of[symbols], np.arange(len(class_prior) + 1))
        class_weights = output_weights[len(self.prior) + 1 :]
        for class_id, (class_start, class_end) in enumerate(zip(bounds, bounds[1:])):
            symbol_weights = output_weights[
                class_id**2 : min((class_id + 1) ** 2, len(self.prior))
            ]
            for start in range(class_start, class_end, 1024):
                batch = slice(start, min(start + 1024, class_end))
                _, predictions = self._predict(contexts[batch])
                logp[order[batch]] = _log_softmax_at(
                    class_weights @ predictions.T, class_id
                ) + (
                    _log_softmax_at(
                        symbol_weights @ predictions.T, symbols[batch] - class_id**2
                    )
                )
        return logp

    def learn(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        grad_sq_sum: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass over the examples, updating `table` and `grad_sq_sum` in place."""
        num_steps = -(-len(symbols) // _TOKENS_PER_STEP)
        class_row = self._class_of() + len(self.prior) + 1
        prior_cdf = np.cumsum(self.prior)[:-1]
        buffer = np.empty_like(grad_sq_sum)
        for step in range(num_steps):
            batch_idx = np.arange(step, len(symbols), num_steps)
            num_groups = -(-len(batch_idx) // _TOKENS_SHARING_NOISE)
            batch_idx = np.resize(batch_idx, num_groups * _TOKENS_SHARING_NOISE)
            targets = symbols[batch_idx]
            noise = np.searchsorted(prior_cdf, rng.random((num_groups, _NOISE_DRAWS)))
            nce_pairs = (targets, noise), (class_row[targets], class_row[noise])
            gradient = self._gradient(contexts.take(batch_idx, axis=0), nce_pairs)
            grad_sq_sum += np.square(gradient, out=buffer)
            gradient /= np.sqrt(grad_sq_sum, out=buffer)
            gradient *= learning_rate
            np.add(self.table, gradient, out=self.table)

    def _class_of(self) -> np.ndarray:
        return np.sqrt(np.arange(len(self.prior))).astype(np.int64)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.table.take(contexts, axis=0).reshape(len(contexts), -1)
        predictions = inputs @ self.table[-inputs.shape[1] :]
        predictions[:, -1] = 1
        return inputs, predictions

    def _gradient(
        self, contexts: np.ndarray, nce_pairs: tuple[tuple[np.ndarray, np.ndarray], ...]
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient for target rows against their group's noise rows.

        Noise is sampled from the prior, so the prior cancels out of the odds.
        """
        width = self.table.shape[1]
        gradient = np.zeros(self.table.shape, np.float32)
        # `add.at` has per-element overhead, so pack two floats into one complex number. The views
        # also give both operands the same dtype object, which its fast path requires and
        # unpickling does not preserve.
        packed = gradient.view(np.complex64).ravel()
        flat_idx = np.arange(len(packed)).reshape(len(gradient), -1)

        def scatter_add(rows, grads):
            np.add.at(
                packed,
                flat_idx.take(rows, axis=0).ravel(),
                grads.ravel().view(np.complex64),
            )

        inputs, predictions = self._predict(contexts)
        prediction_grad = np.zeros_like(predictions)
        for targets, noise in nce_pairs:
            pos_emb = self.table.take(targets, axis=0)
            neg_emb = self.table.take(noise, axis=0)
            grouped = predictions.reshape(len(noise), -1, width)
            pos_coef = (
                1
                - _compute_data_probability(
                    np.einsum("ij,ij->i", predictions, pos_emb)
                )[:, None]
            )
            neg_coef = _compute_data_probability(grouped @ neg_emb.transpose(0, 2, 1))
            prediction_grad += np.multiply(pos_emb, pos_coef, out=pos_emb)
            prediction_grad -= (neg_coef @ neg_emb).reshape(-1, width)
            scatter_add(targets, np.multiply(predictions, pos_coef, out=pos_emb))
            scatter_add(noise, -(neg_coef.transpose(0, 2, 1) @ grouped))
        prediction_grad[:, -1] = 0
        scatter_add(contexts, prediction_grad @ self.table[-inputs.shape[1] :].T)
        gradient[-inputs.shape[1] :] = inputs.T @ prediction_grad
        return gradient


def _compute_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each scored symbol came from the data, not noise."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(_NOISE_DRAWS))))


def _log_softmax_at(logits: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
    """Return each column's log-softmax at the index given by `rows`. Overwrites `logits`."""
    logits -= logits.max(axis=0)
    target_logits = logits[rows, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
