"""The NumPy kernels against brute force, on random input full of ties."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from outskirts.kernels.centers import nearest_center
from outskirts.kernels.components import lowest_connected
from outskirts.kernels.linkage import surviving_indexes
from outskirts.kernels.neighbors import nearest_distances
from outskirts.kernels.networks import Architecture, shuffled, train
from tests import brute_force

generators = st.integers(0, 2**32).map(np.random.default_rng)
examples = settings(max_examples=40, deadline=None, database=None, derandomize=True)


@examples
@given(generators, st.integers(1, 40), st.integers(1, 4), st.sampled_from([0, 1e6]))
def test_the_nearest_centre_is_exact_and_the_first_on_a_tie(rng, k, width, offset):
    points, centers = (offset + rng.integers(0, 9, (n, width)) / 10 for n in (700, k))
    expected = np.square(points[:, None] - centers).sum(axis=2)
    nearest, squared = nearest_center(points, centers)
    assert_array_equal(nearest, expected.argmin(axis=1))
    assert_array_equal(squared, expected.min(axis=1))


@examples
@given(
    generators,
    st.integers(0, 900),
    st.integers(0, 900),
    st.integers(1, 70),
    st.integers(0, 4),
)
def test_nearest_distances_are_exact(rng, n_probes, n_targets, k, decimals):
    probes, targets = (
        rng.standard_t(1, (n, 2)).round(decimals) for n in (n_probes, n_targets)
    )
    weights = rng.integers(1, 4, n_targets)
    padded = np.concatenate(
        [np.repeat(targets, weights, axis=0), np.full((k, 2), np.inf)]
    )
    expected = np.sort(brute_force.distances(probes, padded), axis=1)[:, :k]
    found = nearest_distances(probes, targets, weights, k)
    assert_array_equal(np.sort(found, axis=1), expected)
    assert_array_equal(found[:, -1], expected[:, -1])


@examples
@given(generators, st.integers(1, 25), st.integers(1, 6))
def test_merging_summaries_equals_merging_points(rng, k, n_clusters):
    centers = rng.random((k, 2))
    micro = np.concatenate([np.arange(k), rng.integers(0, k, 100)])
    points = centers[micro] + rng.normal(0, 0.1, (len(micro), 2))
    means = np.array([points[micro == index].mean(axis=0) for index in range(k)])
    survivors = surviving_indexes(centers, means, np.bincount(micro), n_clusters)
    expected = brute_force.merged_labels(points, micro, centers[micro], n_clusters)
    assert_array_equal(survivors[micro], expected)


@examples
@given(generators, st.integers(1, 60), st.integers(0, 70))
def test_components_are_named_by_their_lowest_node(rng, n_nodes, n_links):
    links = rng.integers(0, n_nodes, (n_links, 2))
    expected = np.arange(n_nodes)
    for link in links:
        expected[expected == expected[link].max()] = expected[link].min()
    assert_array_equal(lowest_connected(n_nodes, links), expected)


def forward(network, points):
    values = np.column_stack([np.ones(len(points)), points, np.zeros(len(points))])
    for layer in network:
        values = values @ layer.T
    return values[:, 1:3]


def test_training_with_a_pause_equals_unbroken_adam_with_numerical_gradients():
    architecture = Architecture((2, 3, 2, 1, 2, 3, 2))
    assert architecture.trainable().sum() == 47
    rng = np.random.default_rng(0)
    data_sets = [rng.random((n, 2)) for n in (5, 70, 33)]
    starts = np.stack([architecture.initial(rng) for _ in data_sets])
    tickets = [rng.integers(2**63, size=len(points)) for points in data_sets]
    states = np.stack([starts, 0 * starts, 0 * starts], axis=1)
    for epoch in range(2):
        states = train(
            architecture, states, data_sets, tickets, range(epoch, epoch + 1), 32, 0.01
        )

    for network, points, own, result in zip(starts, data_sets, tickets, states[:, 0]):
        shuffles = [points[shuffled(own, epoch)] for epoch in range(2)]
        assert not np.array_equal(*shuffles)
        batches = [
            rows[at : at + 32] for rows in shuffles for at in range(0, len(points), 32)
        ]
        mean = square = 0
        for step, batch in enumerate(batches, start=1):
            gradient = np.zeros_like(network)
            for place in zip(*architecture.trainable().nonzero()):
                nudge = np.zeros_like(network)
                nudge[place] = 1e-6
                up, down = (
                    np.square(forward(network + n, batch) - batch)
                    for n in (nudge, -nudge)
                )
                gradient[place] = (up - down).mean() / 2e-6
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient**2
            rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            network = network - rate * mean / (np.sqrt(square) + 1e-7)
        assert_allclose(result, network, atol=1e-6)

        encoder, decoder, anchor = (
            part[0] for part in architecture.collapse(result[None])
        )
        assert_allclose(
            anchor + np.outer(points @ encoder, decoder), forward(result, points)
        )
