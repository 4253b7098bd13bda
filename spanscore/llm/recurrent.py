"""A small gated recurrent network over symbols, in numpy, with a softmax in two steps.

The 256 symbols form 16 classes of 16 members.  From the network's state one
softmax predicts the next symbol's class, and a second one, with weights of its
own for each class, predicts the member within that class.  A symbol thus
costs 32 outputs instead of 256.

Arrays keep what belongs to one symbol or text in a column, since numpy works
fastest along long rows.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

WINDOW = 32
CLASSES = MEMBERS = 16
SYMBOLS = CLASSES * MEMBERS


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5  # the same curve, at less cost than by exp


def chosen_chances(scores: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A softmax over each column of ``scores``: the logarithm of the target's chance, and all chances."""
    scores = scores - scores.max(axis=0)
    chances = np.exp(scores)
    total = chances.sum(axis=0)
    log_chance = scores[target, np.arange(len(target))] - np.log(total)
    chances /= total
    return log_chance, chances


@dataclass
class FactoredNetwork:
    """Predicts each symbol from those before it; symbol 0 starts a text."""

    inputs: np.ndarray        # 3 units x symbols: update, reset and candidate gate
    hidden: np.ndarray        # 3 units x units
    classes: np.ndarray       # classes x units
    class_bias: np.ndarray    # classes
    members: np.ndarray       # classes x members x units
    member_bias: np.ndarray   # classes x members

    @classmethod
    def fresh(cls, counts: np.ndarray, units: int, seed: int) -> FactoredNetwork:
        """Random weights; the output biases start at the symbols' frequencies."""
        draw = np.random.default_rng(seed)
        counts = (np.asarray(counts, float) + 1).reshape(CLASSES, MEMBERS)
        return cls(*(x.astype(np.float32) for x in (
            draw.normal(0, 0.3, (3 * units, SYMBOLS)), draw.normal(0, units ** -0.5, (3 * units, units)),
            np.zeros((CLASSES, units)), np.log(counts.sum(axis=1) / counts.sum()),
            np.zeros((CLASSES, MEMBERS, units)), np.log(counts / counts.sum(axis=1, keepdims=True)))))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return tuple(getattr(self, f.name) for f in fields(self))

    def window(self, state: np.ndarray, before: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States ``(units, steps, texts)`` after reading ``before`` (steps, texts)."""
        units = len(state)
        states = np.empty((units, *before.shape), dtype=np.float32)
        given = np.take(self.inputs, before, axis=1)
        for t in range(len(before)):
            carried = self.hidden @ state
            gates = sigmoid(given[:2 * units, t] + carried[:2 * units])
            update, reset = gates[:units], gates[units:]
            fresh = np.tanh(given[2 * units:, t] + reset * carried[2 * units:])
            if keep is not None:
                keep.append((state, update, reset, fresh, carried[2 * units:]))
            state = fresh + update * (state - fresh)
            states[:, t] = state
        return states

    def outcomes(self, states: np.ndarray, target: np.ndarray, slopes: list | None = None) -> np.ndarray:
        """Natural logarithms of the chance of each target symbol, given the state before it.

        With a list ``slopes``, appends what learning needs: the slope by each
        state and by the four output weights.
        """
        order = np.argsort(target, kind="stable")  # symbols of one class stand together
        states, (number, member) = states[:, order], np.divmod(target[order], MEMBERS)
        bounds = np.searchsorted(number, np.arange(CLASSES + 1))
        parts = [(k, slice(bounds[k], bounds[k + 1])) for k in range(CLASSES) if bounds[k] < bounds[k + 1]]
        scores = np.empty((MEMBERS, len(target)), dtype=np.float32)
        for k, own in parts:
            scores[:, own] = self.members[k] @ states[:, own] + self.member_bias[k][:, None]
        log_class, outer = chosen_chances(self.classes @ states + self.class_bias[:, None], number)
        log_member, inner = chosen_chances(scores, member)
        result = np.empty(len(target), dtype=np.float32)
        result[order] = log_class + log_member
        if slopes is not None:
            place = np.arange(len(target))
            outer[number, place] -= 1
            inner[member, place] -= 1
            by_members, by_bias = np.zeros_like(self.members), np.zeros_like(self.member_bias)
            back, moved = np.empty_like(states), self.classes.T @ outer
            for k, own in parts:
                moved[:, own] += self.members[k].T @ inner[:, own]
                by_members[k], by_bias[k] = inner[:, own] @ states[:, own].T, inner[:, own].sum(axis=1)
            back[:, order] = moved
            slopes += [back, outer @ states.T, outer.sum(axis=1), by_members, by_bias]
        return result

    def score(self, texts: list[np.ndarray], rows: int = 1024) -> np.ndarray:
        """Log-likelihood of the symbol sequences, state carried from window to window."""
        total = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for start in range(0, len(order), rows):
            group = order[start:start + rows]
            lengths = np.array([len(texts[i]) for i in group])
            state = np.zeros((self.hidden.shape[1], len(group)), dtype=np.float32)
            last = np.zeros(len(group), dtype=np.uint8)
            for at in range(0, int(lengths[0]), WINDOW):
                alive = int((lengths > at).sum())
                steps = min(WINDOW, int(lengths[0]) - at)
                target = np.zeros((alive, steps), dtype=np.uint8)
                for i in range(alive):
                    part = texts[group[i]][at:at + steps]
                    target[i, :len(part)] = part
                target = np.ascontiguousarray(target.T)
                states = self.window(state[:, :alive], np.vstack([last[None, :alive], target[:-1]]))
                chances = self.outcomes(states.reshape(len(states), -1), target.ravel()).reshape(target.shape)
                chances[np.arange(steps)[:, None] >= lengths[:alive] - at] = 0  # behind the end of a text
                total[group[:alive]] += chances.sum(axis=0, dtype=np.float64)
                state, last = states[:, -1], target[-1]
        return total

    def learn(self, stretches: np.ndarray, passes: int = 4, rows: int = 64, rate: float = 0.01, seed: int = 42) -> None:
        """Truncated backpropagation through time over equally long stretches (Adam steps)."""
        steps, draw = Steps(self), np.random.default_rng(seed)
        for _ in range(passes):
            for group in np.array_split(draw.permutation(len(stretches)), max(1, len(stretches) // rows)):
                steps.read(stretches[group], rate)

    def slopes(self, state: np.ndarray, before: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The state after a window, and how the mean surprise in it changes with each weight."""
        units, kept, output = len(state), [], []
        states = self.window(state, before, kept)
        self.outcomes(states.reshape(units, -1), target.ravel(), output)
        missed = output[0].reshape(states.shape)
        by_hidden, back = np.zeros_like(self.hidden), np.zeros_like(state)
        gates, carried_back = np.empty((3 * units, *before.shape), dtype=np.float32), np.empty((3 * units, state.shape[1]), dtype=np.float32)
        for t in reversed(range(len(kept))):
            old, update, reset, fresh, carried = kept[t]
            back += missed[:, t]
            kept_back = back * update
            d_fresh = (back - kept_back) * (1 - fresh * fresh)
            carried_back[:units] = kept_back * (old - fresh) * (1 - update)
            carried_back[2 * units:] = d_fresh * reset
            carried_back[units:2 * units] = carried_back[2 * units:] * carried * (1 - reset)
            gates[:2 * units, t], gates[2 * units:, t] = carried_back[:2 * units], d_fresh
            by_hidden += carried_back @ old.T
            back = kept_back + self.hidden.T @ carried_back
        read = before.ravel()
        order = np.argsort(read, kind="stable")
        found, first = np.unique(read[order], return_index=True)
        by_inputs = np.zeros_like(self.inputs)
        by_inputs[:, found] = np.add.reduceat(gates.reshape(3 * units, -1).T[order], first, axis=0).T
        return states[:, -1], [(s / target.size).clip(-1, 1) for s in (by_inputs, by_hidden, *output[1:])]


class Steps:
    """Adam steps on a network's weights, which change in place."""

    def __init__(self, network: FactoredNetwork) -> None:
        self.network, self.taken = network, 0
        self.means, self.squares = ([np.zeros_like(w) for w in network.weights] for _ in range(2))

    def read(self, stretches: np.ndarray, rate: float) -> None:
        """Learn from equally long stretches, one step for each window of them."""
        state = np.zeros((self.network.hidden.shape[1], len(stretches)), dtype=np.float32)
        texts = np.vstack([np.zeros((1, len(stretches)), stretches.dtype), stretches.T])
        for at in range(0, len(texts) - 1, WINDOW):
            part = texts[at:at + WINDOW + 1]
            state, slopes = self.network.slopes(state, part[:-1], part[1:])
            self.taken += 1
            for w, g, m, s in zip(self.network.weights, slopes, self.means, self.squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** self.taken)) / (np.sqrt(s / (1 - 0.99 ** self.taken)) + 1e-6)
