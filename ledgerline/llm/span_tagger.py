"""A character tagger in numpy: a bidirectional LSTM under a linear-chain conditional random field.

The network reads a window of characters in both directions and scores every
tag at every character; transitions say which tag follows which. Windows of one
text overlap. Their scores are blended where they do, and one best path is
found through the whole stretch, so a span never depends on where a window ends.
"""

from __future__ import annotations

import numpy as np

#: Characters that the network reads at once, and how far the next window is moved.
WINDOW, STRIDE = 64, 32
HIDDEN = 20
#: Windows that are read together.
BLOCK = 512
#: Other characters share one symbol; 0 stands for places outside the text.
SYMBOLS, FOREIGN = 128, 1
#: Digits share a symbol, and letters don't keep their case.
_SYMBOL_OF = np.arange(SYMBOLS)
_SYMBOL_OF[:2] = FOREIGN
_SYMBOL_OF[65:91] += 32
_SYMBOL_OF[48:58] = 48


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def symbols(points: np.ndarray) -> np.ndarray:
    return np.where(points < SYMBOLS, _SYMBOL_OF[np.minimum(points, SYMBOLS - 1)], FOREIGN)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class SpanTagger:
    """Tag 0 is outside of all spans; tags ``2k + 1`` and ``2k + 2`` begin and go on with a span of kind ``k``."""

    def __init__(self, kinds: int, seed: int = 1):
        rng, self.tags = np.random.default_rng(seed), 2 * kinds + 1
        self.weights = {
            "symbol": rng.normal(0, 0.3, (2, SYMBOLS, 4 * HIDDEN)),
            "before": rng.normal(0, 1 / np.sqrt(HIDDEN), (2, HIDDEN, 4 * HIDDEN)),
            "tag": rng.normal(0, 0.3, (2, HIDDEN, self.tags)),
            "bias": np.zeros(self.tags),
            "first": np.zeros(self.tags),
            "next": np.zeros((self.tags, self.tags)),
        }
        self.weights = {name: values.astype(np.float32) for name, values in self.weights.items()}

    def _read(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores ``(window, place, tag)``, and what each step of both directions had."""
        w, size = self.weights, windows.shape[1]
        steps = np.stack([windows, windows[:, ::-1]])
        state = cell = np.zeros((2, len(windows), HIDDEN), np.float32)
        kept, states = [], np.empty((size, 2, len(windows), HIDDEN), np.float32)
        for t in range(size):
            total = np.stack([w["symbol"][0][steps[0, :, t]], w["symbol"][1][steps[1, :, t]]]) + state @ w["before"]
            gates, fresh = _sigmoid(total[..., :3 * HIDDEN]), np.tanh(total[..., 3 * HIDDEN:])
            let_in, keep, out = np.split(gates, 3, axis=2)
            old, before = cell, state
            cell = keep * cell + let_in * fresh
            shown = np.tanh(cell)
            state = states[t] = out * shown
            kept.append((let_in, keep, out, fresh, old, shown, before))
        scores = states[:, 0] @ w["tag"][0] + states[::-1, 1] @ w["tag"][1] + w["bias"]
        return scores.transpose(1, 0, 2), [steps, states, kept]

    def _slopes(self, errors: np.ndarray, read: list) -> dict[str, np.ndarray]:
        """Slopes of all network weights, from the errors of the tag scores, by going back through time."""
        w, (steps, states, kept) = self.weights, read
        errors = errors.transpose(1, 0, 2)
        both = np.stack([errors, errors[::-1]], axis=1)
        slopes = {name: np.zeros_like(values) for name, values in w.items()}
        slopes["tag"] = np.einsum("tdnh,tdnk->dhk", states, both, optimize=True)
        slopes["bias"] = errors.sum((0, 1))
        to_state = both @ w["tag"].transpose(0, 2, 1)
        later = carried = np.zeros_like(states[0])
        for t in range(len(states) - 1, -1, -1):
            let_in, keep, out, fresh, old, shown, before = kept[t]
            later = later + to_state[t]
            carried = carried + later * out * (1 - shown ** 2)
            total = np.concatenate([carried * fresh * let_in * (1 - let_in), carried * old * keep * (1 - keep),
                                    later * shown * out * (1 - out), carried * let_in * (1 - fresh ** 2)], axis=2)
            slopes["before"] += before.transpose(0, 2, 1) @ total
            for side in (0, 1):
                np.add.at(slopes["symbol"][side], steps[side, :, t], total[side])
            later, carried = total @ w["before"].transpose(0, 2, 1), carried * keep
        return slopes

    def _field(self, scores: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected minus true tags, first tags and transitions over all windows, and the mean loss of a window."""
        n, size, _ = scores.shape
        own = np.exp(scores - scores.max(2, keepdims=True)).astype(np.float64)
        first, move = np.exp(self.weights["first"]), np.exp(self.weights["next"].astype(np.float64))
        ahead, total = np.empty_like(own), np.empty((n, size))
        now = first * own[:, 0]
        for t in range(size):
            now = now if t == 0 else (ahead[:, t - 1] @ move) * own[:, t]
            total[:, t] = now.sum(1)
            ahead[:, t] = now = now / total[:, t, None]
        back, moves = np.ones((n, self.tags)), np.zeros_like(move)
        expected = np.empty_like(own)
        for t in range(size - 1, -1, -1):
            expected[:, t] = ahead[:, t] * back
            if t:
                onward = own[:, t] * back / total[:, t, None]
                moves += move * (ahead[:, t - 1].T @ onward)
                back = onward @ move.T
        true = np.eye(self.tags)[gold]
        loss = -np.log(np.maximum((expected * true).sum(2), 1e-12)).sum(1).mean()
        np.subtract.at(moves, (gold[:, :-1], gold[:, 1:]), 1)
        return expected - true, (expected - true)[:, 0].sum(0), moves, loss

    def fit(self, windows: np.ndarray, gold: np.ndarray, epochs: int = 14, batch: int = 64, rate: float = 0.012) -> float:
        """Learn from windows of symbols and their tags; returns the last epoch's mean loss of a window."""
        rng, step, loss = np.random.default_rng(7), 0, 0.0
        mean = {name: np.zeros_like(v) for name, v in self.weights.items()}
        square = {name: np.zeros_like(v) for name, v in self.weights.items()}
        for epoch in range(epochs):
            order, losses = rng.permutation(len(windows)), []
            for start in range(0, len(order), batch):
                chosen, step = order[start:start + batch], step + 1
                scores, read = self._read(windows[chosen])
                errors, first, moves, loss = self._field(scores, gold[chosen])
                losses.append(loss)
                slopes = self._slopes(errors.astype(np.float32), read) | {"first": first, "next": moves}
                pace = rate * (1 - epoch / epochs)
                for name, slope in slopes.items():
                    slope = np.clip(slope / len(chosen), -1, 1)
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                    change = (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)
                    self.weights[name] = (self.weights[name] - pace * change).astype(np.float32)
            loss = float(np.mean(losses))
        return loss

    def spans(self, points: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """``(kind, start, end)`` of the spans in each stretch of characters; ``bounds`` says where each begins."""
        lengths = np.diff(bounds)
        counts = np.maximum(1, -(-(lengths - STRIDE) // STRIDE))
        of = np.repeat(np.arange(len(lengths)), counts)
        place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, ends = bounds[of] + place * STRIDE, bounds[of + 1]
        coded = np.append(symbols(points), 0)
        scores, weight = np.zeros((len(points), self.tags), np.float32), np.zeros((len(points), 1), np.float32)
        # the middle of a window knows both sides of its characters best
        trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
        for parity in (0, 1):  # windows of one parity don't overlap
            chosen = np.flatnonzero(place % 2 == parity)
            for block in (chosen[i:i + BLOCK] for i in range(0, len(chosen), BLOCK)):
                at = starts[block, None] + np.arange(WINDOW)
                inside = at < ends[block, None]
                read, _ = self._read(coded[np.where(inside, at, len(points))])
                scores[at[inside]] += (read * trust[:, None])[inside]
                weight[at[inside], 0] += np.broadcast_to(trust, at.shape)[inside]
        path = self._best_path(scores / np.maximum(weight, 1), bounds)
        return [self._spans_of(path[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]

    def _best_path(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest tags of each stretch; all stretches advance together, longest first."""
        begins = np.arange(self.tags) % 2 == 1
        follows = np.eye(self.tags, k=1, dtype=bool) & begins[:, None]  # a span goes on from its begin or itself
        allowed = follows | np.eye(self.tags, dtype=bool) & ~begins[:, None] | begins | (np.arange(self.tags) == 0)
        move = np.where(allowed, self.weights["next"], -1e9)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = bounds[:-1][order], lengths[order]
        longest = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right").tolist()
        came, path = np.zeros(scores.shape, np.int8), np.zeros(len(scores), np.int8)
        last = np.zeros((len(order), self.tags))
        for step, n in enumerate(active):
            own = scores[first[:n] + step]
            if step:
                ways = last[:n, :, None] + move
                came[first[:n] + step] = best = ways.argmax(1)
                last[:n] = np.take_along_axis(ways, best[:, None], 1)[:, 0] + own
            else:
                last[:n] = np.where(begins | (np.arange(self.tags) == 0), own, -1e9)
        tag = last.argmax(1)
        for step in range(longest - 1, -1, -1):
            at = first[:active[step]] + step
            path[at] = tag[:len(at)]
            tag[:len(at)] = came[at, tag[:len(at)]]
        return path

    def _spans_of(self, path: np.ndarray) -> list[tuple[int, int, int]]:
        spans = []
        for at in np.flatnonzero(path % 2 == 1).tolist():
            end = at + 1
            while end < len(path) and path[end] == path[at] + 1:
                end += 1
            spans.append(((int(path[at]) - 1) // 2, at, end))
        return spans
