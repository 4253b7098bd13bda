"""The recurrent network against a slow version for one symbol at a time."""

from __future__ import annotations

import numpy as np

from spanscore.llm.recurrent import CLASSES, MEMBERS, SYMBOLS, WINDOW, FactoredNetwork


def random_network(units=5):
    draw = np.random.default_rng(1)
    network = FactoredNetwork.fresh(draw.integers(0, 50, SYMBOLS), units, seed=2)
    for w in network.weights:
        w += draw.normal(0, 0.4, w.shape).astype(np.float32)
    return network


def log_chances(network, text):
    """The logarithm of each symbol's chance, in plain steps and double precision."""
    inputs, hidden, classes, class_bias, members, member_bias = (w.astype(float) for w in network.weights)
    u = hidden.shape[1]
    state, last, found = np.zeros(u), 0, []
    for symbol in text:
        given, carried = inputs[:, last], hidden @ state
        update, reset = np.split(1 / (1 + np.exp(-(given + carried)[:2 * u])), 2)
        fresh = np.tanh(given[2 * u:] + reset * carried[2 * u:])
        state = update * state + (1 - update) * fresh
        every = []
        for k in range(CLASSES):
            outer, inner = np.exp(classes @ state + class_bias), np.exp(members[k] @ state + member_bias[k])
            every += list(outer[k] / outer.sum() * inner / inner.sum())
        assert len(every) == CLASSES * MEMBERS and abs(sum(every) - 1) < 1e-9
        found.append(np.log(every[symbol]))
        last = symbol
    return np.array(found)


def test_scores_equal_the_slow_version():
    network, draw = random_network(), np.random.default_rng(3)
    texts = [draw.integers(0, SYMBOLS, n).astype(np.uint8) for n in (1, 5, WINDOW, WINDOW + 1, 3 * WINDOW + 7, 0, 5)]
    want = [log_chances(network, t).sum() for t in texts]
    assert np.allclose(network.score(texts), want, atol=1e-3) and np.allclose(network.score(texts, rows=2), want, atol=1e-3)


def test_slopes_equal_small_changes_of_the_weights():
    network, draw = random_network(), np.random.default_rng(4)
    texts = draw.integers(0, SYMBOLS, (6, 3)).astype(np.uint8)
    before = np.vstack([np.zeros((1, 3), np.uint8), texts[:-1]])

    def surprise():
        return -np.mean([log_chances(network, t) for t in texts.T])

    _, slopes = network.slopes(np.zeros((5, 3), np.float32), before, texts)
    for weights, slope in zip(network.weights, slopes):
        for at in sorted({int(np.abs(slope).argmax()), *draw.integers(0, weights.size, 4).tolist()}):
            place, old = np.unravel_index(at, weights.shape), weights.flat[at]
            weights[place] = old + 0.01
            up = surprise()
            weights[place] = old - 0.01
            down = surprise()
            weights[place] = old
            assert abs((up - down) / 0.02 - slope[place]) < 2e-3
