"""Vectorised Adam training for many small linear networks.

A network is a stack of square matrices applied to ``(1, x, y, 0, ...)``. Column 0 of each layer
holds the bias, and entries beyond the layer's width are zero padding. Since all layers are linear,
the gradient of a batch depends only on the batch's second moments.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Adam's decay rates, and the epsilon that prevents division by zero (Kingma and Ba, 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
EPSILON = 1e-7
# The multiplier of Knuth's 64-bit linear congruential generator.
SHUFFLE_MULTIPLIER = 6364136223846793005


@dataclass(frozen=True)
class Architecture:
    """Autoencoder layer widths. The output matches the input width, and the bottleneck is 1."""

    widths: tuple[int, ...]

    @property
    def shape(self) -> tuple[int, int, int]:
        """The shape of one network's parameter array."""
        return len(self.widths), max(self.widths) + 1, max(self.widths) + 1

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        """Initialise a network with zero biases and uniform weights (Glorot and Bengio, 2010)."""
        network = np.zeros(self.shape)
        network[:, 0, 0] = 1
        for layer, (n_in, n_out) in zip(network, self._fans()):
            limit = np.sqrt(6 / (n_in + n_out))
            layer[1 : n_out + 1, 1 : n_in + 1] = rng.uniform(
                -limit, limit, (n_out, n_in)
            )
        return network

    def trainable(self) -> np.ndarray:
        """Return a mask that is 1 for trainable weights and biases and 0 elsewhere."""
        mask = np.zeros(self.shape)
        for layer, (n_in, n_out) in zip(mask, self._fans()):
            layer[1 : n_out + 1, : n_in + 1] = 1
        return mask

    def collapse(
        self, networks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return encoders, decoders and biases: ``output = bias + decoder * (encoder @ input)``."""
        n_encoder_layers = self.widths.index(1) + 1
        width = self.widths[-1]
        encoders = _cumulative_products(networks[:, :n_encoder_layers])[:, -1]
        decoders = _cumulative_products(networks[:, n_encoder_layers:])[:, -1]
        features = slice(1, width + 1)
        biases = (decoders @ encoders)[:, features, 0]
        return encoders[:, 1, features], decoders[:, features, 1], biases

    def _fans(self) -> list[tuple[int, int]]:
        return list(zip((self.widths[-1], *self.widths), self.widths))


def train(
    architecture: Architecture,
    states: np.ndarray,
    data_sets: Sequence[np.ndarray],
    tickets: Sequence[np.ndarray],
    epochs: range,
    batch_size: int,
    learning_rate: float,
) -> np.ndarray:
    """Train each network on its own data set with MSE loss, reshuffling every epoch.

    A state holds a network's parameters and Adam's two moment estimates. ``tickets`` holds a
    random shuffle key per point. Training is resumable: splitting the epochs across consecutive
    calls gives the same states as a single call.
    """
    order = np.argsort([-len(points) for points in data_sets], kind="stable")
    n_batches = np.array([-(-len(data_sets[index]) // batch_size) for index in order])
    starts = np.cumsum(n_batches) - n_batches
    # Data sets are sorted largest first, so those with batches remaining are always a prefix.
    active_counts = np.searchsorted(-n_batches, -np.arange(n_batches[0]), side="left")

    networks, adam_m, adam_v = (states[order, part] for part in range(3))
    mask = architecture.trainable()
    width = architecture.widths[-1]
    size = architecture.shape[-1]
    target = np.diag((np.arange(size) <= width).astype(float))
    for epoch in epochs:
        shuffled = (data_sets[i][epoch_permutation(tickets[i], epoch)] for i in order)
        moments = np.concatenate(
            [_batch_moments(rows, batch_size, size) for rows in shuffled]
        )
        moments *= 2 / width
        steps = np.arange(len(moments)) + np.repeat(
            epoch * n_batches - starts + 1, n_batches
        )
        rates = learning_rate * np.sqrt(1 - ADAM_BETA2**steps) / (1 - ADAM_BETA1**steps)
        for batch, n_active in enumerate(active_counts):
            rows = starts[:n_active] + batch
            gradients = _gradients(networks[:n_active], moments[rows], target) * mask
            m, v = adam_m[:n_active], adam_v[:n_active]
            m += (1 - ADAM_BETA1) * (gradients - m)
            v += (1 - ADAM_BETA2) * (gradients * gradients - v)
            networks[:n_active] -= (
                rates[rows, None, None, None] * m / (np.sqrt(v) + EPSILON)
            )
    return np.stack([networks, adam_m, adam_v], axis=1)[np.argsort(order)]


def epoch_permutation(shuffle_keys: np.ndarray, epoch: int) -> np.ndarray:
    """Return an epoch's shuffle order, derived from a random 64-bit key per point.

    Adding a point does not change the relative order of the others.
    """
    return np.argsort(
        shuffle_keys.view(np.uint64)
        * np.uint64(pow(SHUFFLE_MULTIPLIER, epoch + 1, 2**64))
    )


def _batch_moments(
    points: np.ndarray, batch_size: int, padded_width: int
) -> np.ndarray:
    """Return the mean outer product of the padded inputs in each batch."""
    inputs = np.zeros((-(-len(points) // batch_size) * batch_size, padded_width))
    inputs[: len(points), 0] = 1
    inputs[: len(points), 1 : points.shape[1] + 1] = points
    batches = inputs.reshape(-1, batch_size, padded_width)
    sums = batches.swapaxes(1, 2) @ batches
    return sums / sums[:, :1, :1]


def _gradients(
    networks: np.ndarray, moments: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Compute the gradients of all layers for each network's batch by backpropagation."""
    products = _cumulative_products(networks)
    transposed = networks.swapaxes(2, 3)
    errors = np.empty_like(networks)
    np.matmul(products[:, -1] - target, moments, out=errors[:, -1])
    for layer in range(networks.shape[1] - 1, 0, -1):
        np.matmul(transposed[:, layer], errors[:, layer], out=errors[:, layer - 1])
    errors[:, 1:] = errors[:, 1:] @ products[:, :-1].swapaxes(2, 3)
    return errors


def _cumulative_products(networks: np.ndarray) -> np.ndarray:
    """Return the cumulative matrix product up to and including each layer."""
    products = networks.copy()
    for layer in range(1, networks.shape[1]):
        np.matmul(networks[:, layer], products[:, layer - 1], out=products[:, layer])
    return products
