"""A small gated recurrent network over word ids, in numpy.

One gate decides how much of the state each word replaces.  The output is factored: first a class of words, then
a word of that class, so a step costs about two square roots of the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END, OTHER = 0, 1  # ids of the end of a text, which is also what comes before its first word, and of rare words
LEAST_TURNS = 400  # weight updates of a first training run; a short stream is read more often
WINDOW_TOKENS = 16_384  # tokens whose states are held before their words are scored


def _log_softmax(rows: np.ndarray) -> np.ndarray:
    rows = rows - rows.max(axis=1, keepdims=True)
    return rows - np.log(np.exp(rows).sum(axis=1, keepdims=True))


@dataclass
class Network:
    """Weights by name; words are numbered so that class k holds the ids from bounds[k] to bounds[k + 1]."""

    weights: dict[str, np.ndarray]
    bounds: np.ndarray

    @classmethod
    def fresh(cls, n_words: int, n_state: int, seed: int = 0) -> Network:
        """Untrained weights.  Ids go from frequent to rare; small classes hold the frequent words."""
        n_classes = max(1, int(np.sqrt(n_words)))
        bounds = np.unique(np.ceil(np.linspace(0, np.sqrt(n_words), n_classes + 1) ** 2).astype(int)).clip(max=n_words)
        random = np.random.default_rng(seed)
        shapes = {"word": (n_words, 2 * n_state), "state": (n_state, 2 * n_state), "classes": (n_state, len(bounds) - 1), "class_bias": (len(bounds) - 1,), "words": (n_state, n_words), "word_bias": (n_words,)}
        return cls({k: (random.standard_normal(shape) * (0.0 if k.endswith("bias") else 0.1)).astype(np.float32) for k, shape in shapes.items()}, bounds)

    def packed(self) -> np.ndarray:
        """All weights end to end."""
        return np.concatenate([x.ravel() for x in self.weights.values()])

    def with_weights(self, packed: np.ndarray) -> Network:
        """A network of the same shape with weights that `packed` gave."""
        parts = np.split(packed.astype(np.float32), np.cumsum([x.size for x in self.weights.values()])[:-1])
        return Network({k: part.reshape(x.shape) for (k, x), part in zip(self.weights.items(), parts, strict=True)}, self.bounds)

    def step(self, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after each text reads one more word, and the gates and proposals that made it."""
        n = state.shape[1]
        moved = self.weights["word"][words]
        moved += state @ self.weights["state"]
        np.tanh(moved, out=moved)
        moved[:, :n] = moved[:, :n] * np.float32(0.5) + np.float32(0.5)
        return state + moved[:, :n] * (moved[:, n:] - state), moved

    def log_chance(self, states: np.ndarray, words: np.ndarray, slopes: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Natural log of each word's probability; with `slopes`, adds the loss's gradients and returns that of the states."""
        w, kind = self.weights, np.searchsorted(self.bounds, words, side="right") - 1
        every = np.arange(len(words))
        logs = _log_softmax(states @ w["classes"] + w["class_bias"])
        result = logs[every, kind]
        if slopes is not None:
            wrong = np.exp(logs)
            wrong[every, kind] -= 1
            slopes["classes"] += states.T @ wrong
            slopes["class_bias"] += wrong.sum(axis=0)
            back = wrong @ w["classes"].T
        order = np.argsort(kind, kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(len(self.bounds)))
        for k in np.flatnonzero(np.diff(cuts)):
            at, low, high = order[cuts[k] : cuts[k + 1]], self.bounds[k], self.bounds[k + 1]
            if high - low == 1:
                continue
            held = states[at]
            logs = _log_softmax(held @ w["words"][:, low:high] + w["word_bias"][low:high])
            result[at] += logs[np.arange(len(at)), words[at] - low]
            if slopes is not None:
                wrong = np.exp(logs)
                wrong[np.arange(len(at)), words[at] - low] -= 1
                slopes["words"][:, low:high] += held.T @ wrong
                slopes["word_bias"][low:high] += wrong.sum(axis=0)
                back[at] += wrong @ w["words"][:, low:high].T
        return result if slopes is None else back

    def score(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log probability of each text as a whole; `words` holds the texts end to end, without their ends.

        Texts are read side by side.  Their states go on from window to window, so no text is cut.
        """
        order = np.argsort(-counts, kind="stable")
        sizes, starts = counts[order], (np.cumsum(counts) - counts)[order]
        total, state = np.zeros(len(counts)), np.zeros((len(counts), self.weights["state"].shape[0]), np.float32)
        padded = np.append(words, END)
        before = np.full(len(counts), END)
        states, targets, owners, held = [], [], [], 0
        active = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0)) + 1), side="right")  # texts that reach each step
        for t, n in enumerate(active.tolist()):
            state, _ = self.step(before[:n], state[:n])
            before = np.where(sizes[:n] > t, padded[np.minimum(starts[:n] + t, len(words))], END)
            states.append(state)
            targets.append(before)
            owners.append(order[:n])
            held += n
            if held >= WINDOW_TOKENS or t == len(active) - 1:
                logs = self.log_chance(np.concatenate(states), np.concatenate(targets))
                total += np.bincount(np.concatenate(owners), logs, len(counts))
                states, targets, owners, held = [], [], [], 0
        return total

    def train(self, stream: np.ndarray, n_rows: int = 128, window: int = 24, passes: int = 4, rate: float = 0.01, least_turns: int = LEAST_TURNS) -> None:
        """Truncated backpropagation over a stream of texts, each followed by END, read in parallel rows."""
        n_rows = min(n_rows, max(1, len(stream) // (4 * window)))
        width = len(stream) // n_rows
        if width < 2:
            return
        rows = stream[: n_rows * width].reshape(n_rows, width).T
        means = {k: np.zeros_like(v) for k, v in self.weights.items()}
        squares = {k: np.zeros_like(v) for k, v in self.weights.items()}
        windows = 1 + (width - 2) // window
        passes = max(passes, -(-least_turns // windows))
        n_state, turn, turns = self.weights["state"].shape[0], 0, passes * windows
        for _ in range(passes):
            state = np.zeros((n_rows, n_state), np.float32)
            for begin in range(0, width - 1, window):
                read = rows[begin : min(begin + window, width - 1)]
                slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
                states, moves = [state], []
                for words in read:
                    state, moved = self.step(words, state)
                    states.append(state)
                    moves.append(moved)
                target = rows[begin + 1 : begin + 1 + len(read)]
                backs = self.log_chance(np.concatenate(states[1:]), target.ravel(), slopes).reshape(len(read), n_rows, n_state)
                back, inners = np.zeros_like(state), np.empty((len(read), n_rows, 2 * n_state), np.float32)
                for t in range(len(read) - 1, -1, -1):
                    back = back + backs[t]
                    gate, proposal, old = moves[t][:, :n_state], moves[t][:, n_state:], states[t]
                    inner = np.concatenate([back * (proposal - old) * gate * (1 - gate) * 2, back * gate * (1 - proposal**2)], axis=1)
                    slopes["state"] += old.T @ inner
                    inners[t] = inner
                    back = back * (1 - gate) + inner @ self.weights["state"].T
                order = np.argsort(read, axis=None, kind="stable")
                kinds, firsts = np.unique(read.ravel()[order], return_index=True)
                slopes["word"][kinds] = np.add.reduceat(inners.reshape(-1, 2 * n_state)[order], firsts)
                turn += 1
                self._adjust(slopes, means, squares, turn, rate * (1 - turn / (turns + 1)), read.size)

    def _adjust(self, slopes: dict, means: dict, squares: dict, turn: int, rate: float, size: int) -> None:
        """One Adam step on the mean gradient."""
        for name, slope in slopes.items():
            slope /= size
            means[name] += 0.1 * (slope - means[name])
            squares[name] += 0.01 * (slope**2 - squares[name])
            self.weights[name] -= (rate * means[name] / (1 - 0.9**turn) / (np.sqrt(squares[name] / (1 - 0.99**turn)) + 1e-8)).astype(np.float32)
