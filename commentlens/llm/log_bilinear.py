"""A log-bilinear network (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

Tokens are represented by integer *slots*, grouped into classes of equal size. The embeddings of the two previous
slots are multiplied by position-specific matrices and summed to predict the next feature vector. Its dot products
with the target embeddings reweight the unigram distribution at two levels, first across classes and then within the
class, so normalization needs only two small softmaxes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from commentlens.llm.adam import sigmoid
from commentlens.llm.batches import lengths_to_offsets

EMBEDDING_DIM = 12

# Noise classes are shared across a batch. Each token is also contrasted with one noise slot from its own class.
NUM_NOISE_CLASSES = 16

BATCH_TOKENS = 8192

_LEARNING_RATE = 0.3

# Adagrad's initial sum of squared gradients, which keeps updates small for rarely seen slots.
_INITIAL_ACCUMULATOR_VALUE = 8.0

_TOKENS_PER_MATMUL = 512
_MAX_LOGIT = 60.0


@dataclass(frozen=True)
class LogBilinearNetwork:
    """``masses`` holds each slot's smoothed count, one row per class; ``weights`` holds all trainable parameters."""

    masses: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray) -> LogBilinearNetwork:
        """Initialize a network that predicts the unigram distribution for any context."""
        n_rows = 2 * (masses.size + len(masses) + EMBEDDING_DIM)
        network = cls(masses, np.zeros((n_rows, EMBEDDING_DIM), np.float32))
        _, class_context, _, _, position_weights = network.parts()
        rng = np.random.default_rng(0)
        class_context[:] = rng.normal(0, 0.1, class_context.shape)
        position_weights[:] = np.eye(EMBEDDING_DIM) + rng.normal(
            0, 0.1, position_weights.shape
        )
        return network

    def parts(self) -> list[np.ndarray]:
        """Return views of the context embeddings (slot, class), target embeddings (slot, class) and position matrices."""
        *embeddings, position_weights = np.split(
            self.weights, np.cumsum([self.masses.size, len(self.masses)] * 2)
        )
        return [*embeddings, position_weights.reshape(2, EMBEDDING_DIM, EMBEDDING_DIM)]

    def features(self) -> np.ndarray:
        """Return each slot's context embedding plus its class's, so that rare slots fall back on their class."""
        slot_context, class_context, *_ = self.parts()
        return slot_context + np.repeat(class_context, self.masses.shape[1], axis=0)

    def log_lifts(self, trigrams: np.ndarray) -> np.ndarray:
        """Return ln(normalized model probability / unigram probability) for the last slot of each trigram column."""
        (n_classes, class_size), (
            _,
            _,
            slot_targets,
            class_targets,
            position_weights,
        ) = (self.masses.shape, self.parts())
        far_context, near_context = self.features() @ position_weights
        class_ids, idx_in_class = np.divmod(trigrams[2], class_size)
        order = np.argsort(class_ids, kind="stable")
        lifts = np.empty(len(class_ids))
        unigram_probs = np.zeros((2, n_classes + class_size), np.float32)
        unigram_probs[0, :n_classes] = self.masses.sum(axis=1) / self.masses.sum()
        for class_id, (class_start, class_end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(class_ids)).tolist())
        ):
            targets = np.concatenate(
                [
                    class_targets,
                    slot_targets[class_id * class_size : (class_id + 1) * class_size],
                ]
            )
            unigram_probs[1, n_classes:] = (
                self.masses[class_id] / self.masses[class_id].sum()
            )
            for start in range(class_start, class_end, _TOKENS_PER_MATMUL):
                token_idx = order[start : min(start + _TOKENS_PER_MATMUL, class_end)]
                predicted = far_context.take(
                    trigrams[0].take(token_idx), axis=0
                ) + near_context.take(trigrams[1].take(token_idx), axis=0)
                logits = targets @ predicted.T
                logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
                true_logits = (
                    logits[class_id]
                    + logits[
                        n_classes + idx_in_class.take(token_idx),
                        np.arange(len(token_idx)),
                    ]
                )
                lifts[token_idx] = true_logits - np.log(
                    unigram_probs @ np.exp(logits, out=logits)
                ).sum(axis=0)
        return lifts


class NceTrainer:
    """Adagrad trainer for the NCE loss, which contrasts each observed class and slot with unigram noise samples."""

    def __init__(
        self, network: LogBilinearNetwork, accumulator: np.ndarray | None = None
    ) -> None:
        self.network = LogBilinearNetwork(network.masses, network.weights.copy())
        self.squares = (
            np.full_like(network.weights, _INITIAL_ACCUMULATOR_VALUE)
            if accumulator is None
            else accumulator.copy()
        )
        self._random = np.random.default_rng(0)
        self._class_shares = network.masses.sum(axis=1) / network.masses.sum()
        # Concatenated per-class CDFs for sampling: the slots of class c cover the interval from c to c + 1.
        self._reach = np.cumsum(
            network.masses / network.masses.sum(axis=1, keepdims=True)
        )

    def learn(self, trigrams: np.ndarray, batch_tokens: int = BATCH_TOKENS) -> None:
        """Train for one epoch on the trigram columns. Batches are strided so that each one mixes many texts."""
        n_batches = -(-trigrams.shape[1] // batch_tokens)
        class_size = self.network.masses.shape[1]
        for batch_idx in range(n_batches):
            batch = trigrams[:, batch_idx::n_batches]
            batch = batch.take(
                np.argsort(batch[2] // class_size, kind="stable"), axis=1
            ).astype(np.intp)
            class_ids = batch[2] // class_size
            noise_slots = np.searchsorted(
                self._reach[:-1], class_ids + self._random.random(len(class_ids))
            )
            # Systematic sampling (evenly spaced from a random start) has lower variance than independent draws.
            quantiles = (
                np.arange(NUM_NOISE_CLASSES) + self._random.random()
            ) / NUM_NOISE_CLASSES
            gradient = self.gradient(
                batch,
                np.searchsorted(np.cumsum(self._class_shares)[:-1], quantiles),
                noise_slots,
            )
            self.squares += gradient * gradient
            gradient /= np.sqrt(self.squares)
            self.network.weights[:] -= _LEARNING_RATE * gradient

    def gradient(
        self, trigrams: np.ndarray, noise_classes: np.ndarray, noise_slots: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the batch's summed loss, in the same layout as the weights."""
        (n_classes, class_size), features = (
            self.network.masses.shape,
            self.network.features(),
        )
        _, _, slot_targets, class_targets, position_weights = self.network.parts()
        context = features.take(trigrams[:2], axis=0)
        predicted = context[0] @ position_weights[0] + context[1] @ position_weights[1]

        class_ids = trigrams[2] // class_size
        log_noise_ratio = np.float32(np.log(len(noise_classes)))
        true_emb = class_targets.take(class_ids, axis=0)
        noise_emb = class_targets[noise_classes]
        grad_true_logits = (
            sigmoid(np.einsum("td,td->t", predicted, true_emb) - log_noise_ratio)[
                :, None
            ]
            - 1
        )
        grad_noise_logits = sigmoid(predicted @ noise_emb.T - log_noise_ratio)
        grad_class_targets = _sums(
            class_ids, grad_true_logits * predicted, n_classes
        ) + _sums(noise_classes, grad_noise_logits.T @ predicted, n_classes)

        slot_ids = np.stack([trigrams[2], noise_slots])
        slot_emb = slot_targets.take(slot_ids, axis=0)
        grad_slot_logits = sigmoid(np.einsum("td,rtd->rt", predicted, slot_emb))[
            ..., None
        ]
        grad_slot_logits[0] -= 1
        grad_slot_targets = _sums(
            slot_ids, grad_slot_logits * predicted, n_classes * class_size
        )

        grad_predicted = (
            grad_true_logits * true_emb
            + grad_noise_logits @ noise_emb
            + (grad_slot_logits * slot_emb).sum(axis=0)
        )
        grad_slot_context = _sums(
            trigrams[:2],
            grad_predicted @ position_weights.transpose(0, 2, 1),
            n_classes * class_size,
        )
        grad_class_context = np.ones(
            class_size, np.float32
        ) @ grad_slot_context.reshape(n_classes, class_size, EMBEDDING_DIM)
        grad_positions = context.transpose(0, 2, 1) @ grad_predicted
        return np.concatenate(
            [
                grad_slot_context,
                grad_class_context,
                grad_slot_targets,
                grad_class_targets,
                *grad_positions,
            ]
        )


def _sums(row_idx: np.ndarray, vectors: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add ``vectors`` into ``n_rows`` rows at the indices in ``row_idx``."""
    sums = np.zeros(n_rows * EMBEDDING_DIM, vectors.dtype)
    np.add.at(
        sums,
        (row_idx[..., None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)).ravel(),
        vectors.ravel(),
    )
    return sums.reshape(n_rows, EMBEDDING_DIM)
