"""A small gated recurrent language model in numpy: training by truncated backpropagation, and scoring.

The output is factored: first the class of the next symbol, then the symbol
within its class.  Symbols are numbered by falling frequency, and every
``CLASS_SIZE`` of them in turn make a class.  Symbol 0 ends a document.
"""

from __future__ import annotations

import numpy as np

END = 0
CLASS_SIZE = 32
HIDDEN = 24
STREAMS = 256
WINDOW = 16
RATE = 0.08
SCORED_TOGETHER = 1 << 15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    x /= x.sum(axis=1, keepdims=True)
    return x


def _log_share(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the softmax of each row of ``x`` at its ``chosen`` column."""
    most = x.max(axis=1)
    at = x[np.arange(len(x)), chosen] - most
    x -= most[:, None]
    return at - np.log(np.exp(x, out=x).sum(axis=1))


class GatedNetwork:
    """Weights: ``inputs`` (gates by the last symbol), ``state`` (gates by the state), ``classes`` and ``members`` with a last row of biases."""

    NAMES = ("inputs", "state", "classes", "members")

    def __init__(self, counts: np.ndarray, hidden: int = HIDDEN, seed: int = 0):
        """Start from the frequencies of the symbols, which fill whole classes."""
        draw, classes = np.random.default_rng(seed), len(counts) // CLASS_SIZE
        self.hidden = hidden
        self.inputs = draw.normal(0, 0.3, (len(counts), 3 * hidden)).astype(np.float32)
        self.state = draw.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)
        self.classes = np.zeros((hidden + 1, classes), dtype=np.float32)
        self.members = np.zeros((classes, hidden + 1, CLASS_SIZE), dtype=np.float32)
        share = np.log(counts.reshape(classes, CLASS_SIZE) + 0.5)
        self.members[:, -1] = share
        self.classes[-1] = np.log(np.exp(share).sum(axis=1))
        self.squares = {name: np.full(getattr(self, name).shape, 1e-4, dtype=np.float32) for name in self.NAMES}

    def weights(self) -> np.ndarray:
        return np.concatenate([getattr(self, name).ravel() for name in self.NAMES])

    def load(self, weights: np.ndarray) -> GatedNetwork:
        at = 0
        for name in self.NAMES:
            old = getattr(self, name)
            setattr(self, name, weights[at : at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size
        return self

    def step(self, last: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gates and new state after the symbols ``last``."""
        n, x, a = self.hidden, self.inputs[last], h @ self.state
        gates = _sigmoid(x[:, : 2 * n] + a[:, : 2 * n])
        reset, keep = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + reset * a[:, 2 * n :])
        return new + keep * (h - new), reset, keep, new, a[:, 2 * n :]

    def _by_class(self, classes: np.ndarray):
        order = np.argsort(classes, kind="stable")
        found, start = np.unique(classes[order], return_index=True)
        return zip(found, np.split(order, start[1:]), strict=True)

    def log_likelihoods(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        states = np.hstack([states, np.ones((len(states), 1), dtype=np.float32)])
        classes, member = np.divmod(symbols, CLASS_SIZE)
        out = _log_share(states @ self.classes, classes)
        for c, rows in self._by_class(classes):
            out[rows] += _log_share(states[rows] @ self.members[c], member[rows])
        return out

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-likelihood of each whole sequence of symbols; its state runs from its first symbol to its last."""
        lengths = np.array([len(x) for x in texts])
        order = np.argsort(-lengths, kind="stable")
        flat, start = np.concatenate(texts), (np.cumsum(lengths) - lengths)[order]
        lengths, sums = lengths[order], np.zeros(len(texts))
        h, last = np.zeros((len(texts), self.hidden), dtype=np.float32), np.full(len(texts), END)
        states, symbols, owners, held = [], [], [], 0
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than each time
        for t, n in enumerate(active):
            h = self.step(last[:n], h[:n])[0]
            last = flat[start[:n] + t]
            states.append(h)
            symbols.append(last)
            owners.append(order[:n])
            held += n
            if held >= SCORED_TOGETHER or t == len(active) - 1:
                each = self.log_likelihoods(np.concatenate(states), np.concatenate(symbols))
                sums += np.bincount(np.concatenate(owners), each, len(sums))
                states, symbols, owners, held = [], [], [], 0
        return sums

    def train(self, symbols: np.ndarray) -> None:
        """One pass over documents laid end to end, each closed by ``END``.

        They are cut into parallel streams.  Gradients reach back over one
        window; the state goes on into the next one and starts afresh with
        each document.
        """
        streams = min(STREAMS, max(1, len(symbols) // (4 * WINDOW)))
        length = -(-len(symbols) // streams)
        grid = np.append(symbols, np.full(streams * length - len(symbols), END)).reshape(streams, length).T
        last, h = np.full(streams, END), np.zeros((streams, self.hidden), dtype=np.float32)
        for at in range(0, length, WINDOW):
            ahead = grid[at : at + WINDOW]
            h = self._window(np.vstack([last[None], ahead[:-1]]), ahead, h)
            last = ahead[-1]

    def _window(self, before: np.ndarray, ahead: np.ndarray, h: np.ndarray) -> np.ndarray:
        steps = []
        for last in before:
            h = h * (last != END)[:, None]
            steps.append((h, *self.step(last, h)))
            h = steps[-1][1]
        d_states, grads = self._output_gradients(np.concatenate([s[1] for s in steps]), ahead.ravel())
        d_states = d_states.reshape(len(steps), *h.shape)
        d_state, d_inputs, dh = np.zeros_like(self.state), [], np.zeros_like(h)
        for (old, _, reset, keep, new, a), d, last in zip(reversed(steps), d_states[::-1], before[::-1], strict=True):
            dh = dh + d
            d_new = dh * (1 - keep) * (1 - new * new)
            d_keep = dh * (old - new) * keep * (1 - keep)
            d_reset = d_new * a * reset * (1 - reset)
            d_gates = np.hstack([d_reset, d_keep, d_new * reset])
            d_inputs.append(np.hstack([d_reset, d_keep, d_new]))
            d_state += old.T @ d_gates
            dh = (dh * keep + d_gates @ self.state.T) * (last != END)[:, None]
        last, d_inputs = before[::-1].ravel(), np.concatenate(d_inputs)
        order = np.argsort(last, kind="stable")
        rows, start = np.unique(last[order], return_index=True)
        self._update("inputs", np.add.reduceat(d_inputs[order], start), rows)
        self._update("state", d_state)
        for name, grad in grads.items():
            self._update(name, grad)
        return h

    def _output_gradients(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        states = np.hstack([states, np.ones((len(states), 1), dtype=np.float32)]).astype(np.float32)
        classes, member = np.divmod(symbols, CLASS_SIZE)
        scale = np.float32(1 / len(symbols))
        d = _softmax(states @ self.classes) * scale
        d[np.arange(len(symbols)), classes] -= scale
        d_states, d_classes, d_members = d @ self.classes[:-1].T, states.T @ d, np.zeros_like(self.members)
        for c, rows in self._by_class(classes):
            own = states[rows]
            d = _softmax(own @ self.members[c]) * scale
            d[np.arange(len(rows)), member[rows]] -= scale
            d_states[rows] += d @ self.members[c, :-1].T
            d_members[c] = own.T @ d
        return d_states, {"classes": d_classes, "members": d_members}

    def _update(self, name: str, grad: np.ndarray, rows=slice(None)) -> None:
        squares, weights = self.squares[name], getattr(self, name)
        squares[rows] += grad * grad
        weights[rows] -= RATE * grad / np.sqrt(squares[rows])
