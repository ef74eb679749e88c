"""A small gated recurrent network over word codes, in numpy.

The state after the words so far predicts the class of the next word and, for
the classes that hold frequent words, the word within it, so no softmax ever
spans the whole vocabulary. Rare words are known by their class alone.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

HIDDEN = 16
#: Classes of frequent words, words in each, and classes of rare words.
CLASSES, CLASS_WORDS, RARE_CLASSES = 32, 64, 32
FREQUENT = CLASSES * CLASS_WORDS
#: Steps that are computed, and in training propagated back, at a time.
WINDOW = 16
#: Weights that are changed at a time, so that they stay in the processor's cache.
BLOCK = 8192
#: Places of a text that training reads side by side, how often it reads each text, and its first step size.
STREAMS, PASSES, RATE = 128, 3, 0.01


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.negative(x)
    np.exp(x, out=x)
    x += 1
    return np.divide(1, x, out=x)


def _choose(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's chosen column under a softmax of ``x``, which then holds the exponentials; and their sums."""
    if not x.size:
        return np.zeros(len(x), x.dtype), np.ones(len(x), x.dtype)
    top = x.max()
    if top - x.min() > 80:  # one top for all rows would leave some of them without any share
        top = x.max(axis=1, keepdims=True)
    x -= top
    picked = x[np.arange(len(x)), chosen]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    return picked - np.log(total), total


def _errors(shares: np.ndarray, total: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The slope of the loss for the inputs of a softmax, from what ``_choose`` left."""
    shares /= total[:, None]
    shares[np.arange(len(shares)), chosen] -= 1
    return shares


def _stack(steps: Iterable[np.ndarray]) -> np.ndarray:
    """``np.stack``, but faster for many small arrays."""
    steps = list(steps)
    return np.concatenate(steps).reshape(len(steps), *steps[0].shape)


def pace(number: int, passes: int = PASSES) -> float:
    """Step size of a pass; the last one takes a tenth of the first."""
    return RATE * (1 - 0.9 * number / max(1, passes - 1))


def class_of(codes: np.ndarray) -> np.ndarray:
    """Codes below ``FREQUENT`` are words, class by class; the others are rare classes."""
    return np.where(codes < FREQUENT, codes // CLASS_WORDS, codes - FREQUENT + CLASSES)


class GatedNetwork:
    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        shapes = {
            "inputs": (FREQUENT + RARE_CLASSES, 3 * HIDDEN), "recurrent": (HIDDEN, 3 * HIDDEN),
            "classes": (HIDDEN, CLASSES + RARE_CLASSES), "class_bias": (CLASSES + RARE_CLASSES,),
            "words": (CLASSES, HIDDEN, CLASS_WORDS), "word_bias": (CLASSES, CLASS_WORDS),
        }
        self.weights = {k: (rng.standard_normal(s) * (0 if "bias" in k else 0.1)).astype(np.float32) for k, s in shapes.items()}

    def advance(self, state: np.ndarray, given: np.ndarray):
        """The state after one more word, whose inputs are ``given``, and what training needs to go back."""
        own = state @ self.weights["recurrent"]
        gates = _sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        return new + keep * (state - new), (keep, reset, new, own[:, 2 * HIDDEN:])

    def log_probability(self, states: np.ndarray, codes: np.ndarray, gradients: dict | None = None):
        """Natural log of each next code's probability; with ``gradients``, also the slope for the states."""
        w, of = self.weights, class_of(codes).astype(np.uint8)
        order = np.argsort(of, kind="stable")
        states, codes, of = states.take(order, axis=0), codes.take(order), of.take(order)
        by_class = states @ w["classes"]
        by_class += w["class_bias"]
        found, total = _choose(by_class, of)
        slope = None
        if gradients is not None:
            error = _errors(by_class, total, of)
            gradients["classes"] += states.T @ error
            gradients["class_bias"] += error.sum(axis=0)
            slope = error @ w["classes"].T
        ends = np.searchsorted(of, np.arange(CLASSES + 1)).tolist()
        parts = [(c, slice(*ends[c:c + 2])) for c in range(CLASSES) if ends[c] < ends[c + 1]]
        word = codes[:ends[-1]] % CLASS_WORDS
        by_word = np.empty((ends[-1], CLASS_WORDS), by_class.dtype)
        for c, at in parts:
            np.matmul(states[at], w["words"][c], out=by_word[at])
            by_word[at] += w["word_bias"][c]
        within, total = _choose(by_word, word)
        found[:ends[-1]] += within
        if gradients is not None:
            error = _errors(by_word, total, word)
            for c, at in parts:
                gradients["words"][c] += states[at].T @ error[at]
                gradients["word_bias"][c] += error[at].sum(axis=0)
                slope[at] += error[at] @ w["words"][c].T
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return found.take(back), None if slope is None else slope.take(back, axis=0)

    def score(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-probability of each whole sequence; all advance together and keep their state between windows."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = bounds[:-1][order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
        state, total = np.zeros((len(lengths), HIDDEN), np.float32), np.zeros(len(lengths))
        for begin in range(0, len(active), WINDOW):
            states, nexts, owners = [], [], []
            for step, n in enumerate(active[begin:begin + WINDOW].tolist(), begin):
                state, word = state[:n], codes[first[:n] + step]
                states.append(state)
                nexts.append(word)
                owners.append(np.arange(n))
                state, _ = self.advance(state, self.weights["inputs"][word])
            found, _ = self.log_probability(np.concatenate(states), np.concatenate(nexts))
            total += np.bincount(np.concatenate(owners), found, len(total))
        out = np.empty(len(total))
        out[order] = total
        return out

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([w.reshape(-1) for w in self.weights.values()])

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of ``flat`` in the shapes of the weights."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        return {k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), np.split(flat, ends[:-1]))}

    def set_weights(self, flat: np.ndarray) -> None:
        self.weights = self._named(flat.copy())

    def fit(self, codes: np.ndarray, ends: np.ndarray, streams: int = STREAMS, passes: int = PASSES) -> None:
        """All passes over sequences laid end to end; ``ends`` marks the last code of each."""
        for number in range(passes):
            self.learn([(codes, ends)], pace(number, passes), streams)

    def learn(self, pieces: Iterable[tuple[np.ndarray, np.ndarray]], rate: float, streams: int = STREAMS) -> int:
        """One pass of truncated backpropagation through time; returns the number of codes learnt from.

        Each piece holds sequences laid end to end and marks the last code of
        each. The state starts afresh after it and is carried from window to
        window otherwise. The last window may be partly empty, so every code counts.
        """
        flat = self.flat_weights()
        self.weights = self._named(flat)
        mean, square, slope = (np.zeros_like(flat) for _ in range(3))
        slopes = self._named(slope)
        step = learnt = 0
        for codes, ends in pieces:
            learnt += len(codes)
            length = -(-len(codes) // (streams * WINDOW)) * WINDOW
            rows = -(-len(codes) // max(1, length))
            laid, goes_on, filled = (np.pad(x, (0, rows * length - len(codes))).reshape(rows, length).T
                                     for x in (codes, ~ends, np.ones(len(codes), bool)))
            goes_on = goes_on[:, :, None].astype(np.float32)
            state = np.zeros((rows, HIDDEN), np.float32)
            for begin in range(0, length, WINDOW):
                window, real = laid[begin:begin + WINDOW], filled[begin:begin + WINDOW]
                given = self.weights["inputs"].take(window, axis=0)
                states, seen = [], []
                for t in range(WINDOW):
                    states.append(state)
                    state, kept = self.advance(state, given[t])
                    state = state * goes_on[begin + t]
                    seen.append(kept)
                states = _stack(states)
                slope[:] = 0
                if real.all():
                    _, out = self.log_probability(states.reshape(-1, HIDDEN), window.reshape(-1), slopes)
                    out = out.reshape(states.shape)
                else:
                    out = np.zeros(states.shape, np.float32)
                    _, out[real] = self.log_probability(states[real], window[real], slopes)
                self._back(states, seen, window, goes_on[begin:begin + WINDOW], out, slopes)
                step += 1
                slope /= real.sum() / WINDOW
                for at in range(0, len(flat), BLOCK):
                    part = slice(at, at + BLOCK)
                    self._step(flat[part], slope[part], mean[part], square[part], rate, step)
        return learnt

    @staticmethod
    def _step(weights, slope, mean, square, rate: float, step: int) -> None:
        """One step by Adam's rule; changes all arrays in place."""
        mean += 0.1 * (slope - mean)
        slope *= slope
        slope -= square
        slope *= 0.01
        square += slope
        size = np.sqrt(square)
        size += 1e-6 * (1 - 0.99 ** step) ** 0.5
        np.divide(mean, size, out=size)
        size *= rate * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
        weights -= size

    def _back(self, states, seen, window, goes_on, out, slopes) -> None:
        keep, reset, new, own = map(_stack, zip(*seen))
        for_new, for_keep, for_reset = (1 - keep) * (1 - new ** 2), (states - new) * keep * (1 - keep), own * reset * (1 - reset)
        given, through = (np.empty((*states.shape[:2], 3 * HIDDEN), np.float32) for _ in range(2))
        recurrent = np.ascontiguousarray(self.weights["recurrent"].T)
        behind = np.zeros_like(states[0])
        for t in reversed(range(len(window))):
            behind = behind * goes_on[t]
            to_new = behind * for_new[t]
            through[t, :, :HIDDEN] = behind * for_keep[t]
            through[t, :, HIDDEN:2 * HIDDEN] = to_new * for_reset[t]
            through[t, :, 2 * HIDDEN:] = to_new * reset[t]
            given[t, :, 2 * HIDDEN:] = to_new
            behind = behind * keep[t] + through[t] @ recurrent + out[t]
        given[:, :, :2 * HIDDEN] = through[:, :, :2 * HIDDEN]
        slopes["recurrent"] += states.reshape(-1, HIDDEN).T @ through.reshape(-1, 3 * HIDDEN)
        codes = window.reshape(-1).astype(np.uint16)
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        slopes["inputs"][codes[first]] += np.add.reduceat(given.reshape(-1, 3 * HIDDEN).take(order, axis=0), first)
