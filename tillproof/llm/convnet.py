"""A convolutional text classifier in NumPy (Kim, "Convolutional neural networks for sentence classification", 2014).

Each word vector is the sum of several hash embeddings, so no vocabulary is needed and a single collision has
little effect. Filters of several widths are convolved over the full text, followed by global max pooling and a
logistic output layer. A single insult therefore counts as much in a long text as in a short one.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillproof.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    offsets_to_parent_indices,
    split_words,
)

_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…–—"
_STEM_LENGTH = 5
_WORD_HASH_SHIFTS = (0, 21, 42)
_CONFIDENCE_SIGMAS = 3.0
_BATCH_SIZE = 32
_STEP = 0.1
_EMBEDDING_STEP = 0.02
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. ``filters`` is the number of filters per width."""

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    steps: int = 400
    seed: int = 0


@dataclass
class Network:
    """Model parameters. ``kernels[offset]`` holds the weights at that window offset, 0 beyond a filter's width.

    Embedding row 0 is fixed at zero and left-pads each text, so that no window spans words from two texts.
    """

    embeddings: np.ndarray
    kernels: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the log odds of the positive class for each text."""
        embedding_ids, sequence, offsets = self.encode(texts)
        vectors = self.embeddings[embedding_ids].sum(axis=0).take(sequence, axis=0)
        pooled = np.maximum.reduceat(self.responses(vectors), offsets[:-1], axis=1).T
        return pa.array(
            self.activated(pooled).astype(np.float64) @ self.output + self.output_bias
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedding ids of each distinct word, the padded sequence of word indices, and per-text offsets."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        normalized = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _PUNCTUATION))
        word_hashes = _hash_words(normalized)
        stem_hashes = _hash_words(pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH))
        hashes = np.stack(
            [
                *(word_hashes >> np.uint64(shift) for shift in _WORD_HASH_SHIFTS),
                stem_hashes,
            ]
        )
        embedding_ids = np.pad(
            (hashes % np.uint64(len(self.embeddings) - 1)).astype(np.int32) + 1,
            ((0, 0), (1, 0)),
        )

        padding = len(self.kernels)
        sequence = np.zeros(len(words) + padding * len(texts), np.int32)
        sequence[
            np.arange(len(words)) + padding * (offsets_to_parent_indices(offsets) + 1)
        ] = (encoded.indices.to_numpy() + 1)
        return embedding_ids, sequence, offsets + padding * np.arange(len(offsets))

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Convolve each filter over the word vectors, returning feature maps indexed by window start."""
        feature_maps = self.kernels[0] @ vectors.T
        for offset, kernel in enumerate(self.kernels[1:], 1):
            feature_maps[:, :-offset] += kernel @ vectors[offset:].T
        return feature_maps

    def activated(self, pooled: np.ndarray) -> np.ndarray:
        """Add the filter bias to the max-pooled features and apply ReLU."""
        return np.maximum(pooled + self.filter_bias, 0)


def train_network(
    texts: pa.Array, labels: np.ndarray, settings: NetworkSettings = NetworkSettings()
) -> Network:
    """Fit a network to texts and their boolean labels, by backpropagation of the log loss over minibatches.

    Max pooling passes gradients only to the highest-scoring words, so random initialization tends to miss rare
    predictive words. The first embedding dimension is therefore initialized to each bucket's log-odds gain for the
    positive class (Li et al., "Initializing convolutional filters with semantic features", 2017). If either class
    has no examples, training is skipped and every text gets the smoothed positive rate.
    """
    rng = np.random.default_rng(settings.seed)
    filter_widths = np.repeat(settings.widths, settings.filters)
    kernel_mask = (np.arange(max(settings.widths))[:, None] < filter_widths)[:, :, None]
    kernels = rng.normal(0, 0.2, (*kernel_mask.shape[:2], settings.dimensions))
    kernels[:, :, 0] += 1 / np.sqrt(filter_widths)
    network = Network(
        embeddings=np.zeros((settings.buckets, settings.dimensions), np.float32),
        kernels=(kernels * kernel_mask).astype(np.float32),
        filter_bias=np.zeros(len(filter_widths), np.float32),
        output=np.zeros(len(filter_widths), np.float32),
        output_bias=np.log([(labels.sum() + 1) / ((~labels).sum() + 1)]),
    )
    if labels.all() or not labels.any():
        return network

    examples = []
    for chunk in iter_chunks(texts):
        embedding_ids, sequence, offsets = network.encode(chunk)
        examples += np.split(embedding_ids[:, sequence], offsets[1:-1], axis=1)
    network.embeddings[:, 0], loo_corrections = _estimate_log_odds(
        examples, labels, settings.buckets
    )

    dense_params = (
        network.kernels,
        network.filter_bias,
        network.output,
        network.output_bias,
    )
    squared_grad_sums = [np.full_like(parameter, 1e-3) for parameter in dense_params]
    for _ in range(settings.steps):
        batch = rng.choice(
            len(examples), min(_BATCH_SIZE, len(examples)), replace=False
        )
        embedding_ids = np.hstack([examples[i] for i in batch])
        vectors = network.embeddings[embedding_ids].sum(axis=0)
        vectors[:, 0] -= np.concatenate([loo_corrections[i] for i in batch])
        offsets = sizes_to_offsets([examples[i].shape[1] for i in batch])
        dense_grads, positions, vector_grads = _compute_gradients(
            network, vectors, offsets, labels[batch]
        )
        for update_ids in embedding_ids[:, positions]:
            np.subtract.at(
                network.embeddings, update_ids, _EMBEDDING_STEP * vector_grads
            )
        network.embeddings[0] = 0
        for parameter, grad, squared_grad_sum in zip(
            dense_params, dense_grads, squared_grad_sums
        ):
            squared_grad_sum += grad**2
            parameter -= (
                _STEP * (grad + _WEIGHT_DECAY * parameter) / np.sqrt(squared_grad_sum)
            )
        network.kernels *= kernel_mask
    return network


def _compute_gradients(
    network: Network, vectors: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss, returning dense gradients, word positions and their vector gradients."""
    feature_maps = network.responses(vectors)
    max_positions = np.array(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
    )
    pooled = network.activated(
        feature_maps[np.arange(len(feature_maps)), max_positions]
    )

    probability = (1 + np.tanh((pooled @ network.output + network.output_bias) / 2)) / 2
    logit_grad = (probability - labels) / len(labels)
    pooled_grad = logit_grad[:, None] * network.output * (pooled > 0)
    # Windows that extend past the last word wrap around to the leading padding.
    positions = (max_positions + np.arange(len(network.kernels))[:, None, None]) % len(
        vectors
    )
    kernel_grad = np.einsum("tf,otfd->ofd", pooled_grad, vectors[positions])
    dense_grads = (
        kernel_grad,
        pooled_grad.sum(axis=0),
        logit_grad @ pooled,
        logit_grad.sum(keepdims=True),
    )
    return (
        dense_grads,
        positions,
        np.einsum("tf,ofd->otfd", pooled_grad, network.kernels),
    )


def _estimate_log_odds(
    examples: list[np.ndarray], labels: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Estimate each bucket's log-odds gain from the Wilson lower bound on the positive rate of its texts.

    Also return per-word leave-one-out corrections: the part of the gain due to each example's own label. Training
    subtracts these to prevent target leakage, so the filters see a signal as weak as it will be on unseen texts.
    """
    counts = np.zeros((2, num_buckets))
    for example, label in zip(examples, labels):
        counts[int(label), example] += 1
    counts[:, 0] = 0
    neg_counts, pos_counts = counts
    prior_odds = (pos_counts.sum() + 1) / (neg_counts.sum() + 1)
    z_squared = _CONFIDENCE_SIGMAS**2

    def compute_gain(n_neg: np.ndarray, n_pos: np.ndarray) -> np.ndarray:
        total = np.maximum(n_neg + n_pos, 1)
        lower_bound = (
            n_pos
            + z_squared / 2
            - np.sqrt(z_squared * (n_pos * n_neg / total + z_squared / 4))
        ) / (total + z_squared)
        return np.log(
            np.maximum(lower_bound / (1 - lower_bound) / prior_odds, 1),
            dtype=np.float32,
        )

    gains = compute_gain(neg_counts, pos_counts)
    loo_counts = np.maximum(counts - 1, 0)
    loo_corrections = gains - compute_gain(
        loo_counts[0], pos_counts
    ), gains - compute_gain(neg_counts, loo_counts[1])
    return gains, [
        loo_corrections[int(label)][example].sum(axis=0)
        for example, label in zip(examples, labels)
    ]


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]
