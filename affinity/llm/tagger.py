"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Small enough to train in seconds on the driver and to send to every task.  Tags
are 0 for ordinary text and 1, 2, ... for the kinds of span; transitions learn
that kinds do not change inside a span.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
EMBEDDED, HIDDEN = 12, 20
ALPHABET = 129


def characters(text: str) -> np.ndarray:
    """Code points of a text; all beyond ASCII share one number, and 0 pads."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), ALPHABET - 1).astype(np.int32)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    def __init__(self, tags: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        shape = lambda *size: (draw.standard_normal(size) / np.sqrt(size[0])).astype(np.float32)
        self.weights = {"embed": shape(ALPHABET, EMBEDDED) * 5, "out": shape(2 * HIDDEN, tags), "out_bias": np.zeros(tags, np.float32)}
        self.weights["moves"] = np.zeros((tags, tags), np.float32)
        for side in "fb":
            self.weights |= {f"{side}_in": shape(EMBEDDED, 4 * HIDDEN), f"{side}_back": shape(HIDDEN, 4 * HIDDEN)}
            self.weights[f"{side}_bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)

    def _run(self, side: str, embedded: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; ``keep`` gets what the backward pass needs."""
        w = self.weights
        entering = embedded @ w[f"{side}_in"] + w[f"{side}_bias"]
        count, length, _ = embedded.shape
        state = cell = np.zeros((count, HIDDEN), np.float32)
        states = np.empty((count, length, HIDDEN), np.float32)
        for t in range(length) if side == "f" else reversed(range(length)):
            gates = entering[:, t] + state @ w[f"{side}_back"]
            opened = 0.5 + 0.5 * np.tanh(0.5 * gates[:, : 3 * HIDDEN])
            taken, held, shown = np.split(opened, 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell = cell, held * cell + taken * new
            squashed = np.tanh(cell)
            if keep is not None:
                keep.append((t, state, before, taken, held, shown, new, squashed))
            states[:, t] = state = shown * squashed
        return states

    def scores(self, windows: np.ndarray) -> np.ndarray:
        embedded = self.weights["embed"][windows]
        both = np.concatenate([self._run("f", embedded), self._run("b", embedded)], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        scores, moves = self.scores(windows), self.weights["moves"]
        best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + moves
            came[:, t] = paths.argmax(1)
            best = paths.max(1) + scores[:, t]
        tags = np.empty(windows.shape, np.int8)
        tags[:, -1], rows = best.argmax(1), np.arange(len(windows))
        for t in range(scores.shape[1] - 1, 0, -1):
            tags[:, t - 1] = came[rows, t, tags[:, t]]
        return tags

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradients."""
        w, (count, length) = self.weights, windows.shape
        embedded, kept = w["embed"][windows], {"f": [], "b": []}
        both = np.concatenate([self._run(side, embedded, kept[side]) for side in "fb"], axis=2)
        scores = both @ w["out"] + w["out_bias"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + w["moves"], 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(w["moves"] + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        rows, places = np.arange(count)[:, None], np.arange(length)[None]
        told = scores[rows, places, tags].sum(1) + w["moves"][tags[:, :-1], tags[:, 1:]].sum(1)
        slope = np.exp(ahead + behind - total[:, None, None])
        slope[rows, places, tags] -= 1
        slope /= count
        paired = ahead[:, :-1, :, None] + w["moves"] + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        made = {"moves": np.exp(paired).sum((0, 1)) / count}
        np.subtract.at(made["moves"], (tags[:, :-1], tags[:, 1:]), 1 / count)
        made |= {"out": np.einsum("bth,btk->hk", both, slope), "out_bias": slope.sum((0, 1))}
        leaving, into = slope @ w["out"].T, np.zeros_like(embedded)
        for side, part in (("f", leaving[..., :HIDDEN]), ("b", leaving[..., HIDDEN:])):
            gates, back = np.empty((count, length, 4 * HIDDEN), np.float32), np.zeros_like(w[f"{side}_back"])
            state_slope = cell_slope = np.zeros((count, HIDDEN), np.float32)
            for t, state, before, taken, held, shown, new, squashed in reversed(kept[side]):
                here = part[:, t] + state_slope
                cell_slope = cell_slope + here * shown * (1 - squashed**2)
                gates[:, t] = np.concatenate(
                    [
                        cell_slope * new * taken * (1 - taken),
                        cell_slope * before * held * (1 - held),
                        here * squashed * shown * (1 - shown),
                        cell_slope * taken * (1 - new**2),
                    ],
                    axis=1,
                )
                back += state.T @ gates[:, t]
                state_slope, cell_slope = gates[:, t] @ w[f"{side}_back"].T, cell_slope * held
            made |= {f"{side}_back": back, f"{side}_bias": gates.sum((0, 1)), f"{side}_in": np.einsum("bte,btg->eg", embedded, gates)}
            into += gates @ w[f"{side}_in"].T
        made["embed"] = np.zeros_like(w["embed"])
        np.add.at(made["embed"], windows, into)
        return float((total - told).mean()), made

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 48, seed: int = 0) -> float:
        """Adam over random batches; returns the last loss."""
        draw, loss = np.random.default_rng(seed), 0.0
        means = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(windows), min(batch, len(windows)))
            loss, slopes = self.gradients(windows[chosen], tags[chosen])
            for name, slope in slopes.items():
                slope = np.clip(slope, -5, 5)
                first, second = means[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
                self.weights[name] = self.weights[name] - (
                    rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
                ).astype(np.float32)
        return loss
