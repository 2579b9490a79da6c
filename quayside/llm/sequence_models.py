"""Small conditional random fields, trained on the spot by stochastic gradient ascent.

Both take features as strings. Scores are sums of one weight for each feature
and label; training maximises the likelihood of the labelled sequences, with
exact marginals from dynamic programming.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

RATE, PENALTY = 0.3, 1e-4


class _Weights:
    """Weights of a number of labels by feature, with an own learning rate for each (AdaGrad)."""

    def __init__(self, labels: int):
        self.labels = labels
        self.values: dict[str, np.ndarray] = {}
        self._squares: dict[str, np.ndarray] = defaultdict(lambda: np.full(labels, 1e-6))

    def score(self, features: Sequence[str]) -> np.ndarray:
        return sum((self.values[f] for f in features if f in self.values), np.zeros(self.labels))

    def climb(self, feature: str, slope: np.ndarray) -> None:
        now = self.values.setdefault(feature, np.zeros(self.labels))
        slope = slope - PENALTY * now
        self._squares[feature] += slope**2
        now += RATE * slope / np.sqrt(self._squares[feature])


def _log_sum(x: np.ndarray, axis: int | None = None) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis=axis)


class LinearChain:
    """Tags 0 outside, 1 begin, 2 inside; inside only follows begin or inside."""

    _MOVES = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]], dtype=float)

    def __init__(self):
        self.weights = _Weights(3)
        self.moves = _Weights(9)

    def _scores(self, tokens: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        emit = np.array([self.weights.score(f) for f in tokens])
        emit[0, 2] = -np.inf
        return emit, self.moves.score(["move"]).reshape(3, 3) + self._MOVES

    def fit(self, sequences: Sequence[tuple[Sequence[Sequence[str]], Sequence[int]]], passes: int = 6) -> LinearChain:
        for _ in range(passes):
            for tokens, tags in sequences:
                emit, move = self._scores(tokens)
                n = len(tokens)
                ahead, back = emit.copy(), np.zeros((n, 3))
                for i in range(1, n):
                    ahead[i] += _log_sum(ahead[i - 1][:, None] + move, axis=0)
                for i in range(n - 2, -1, -1):
                    back[i] = _log_sum(move + emit[i + 1] + back[i + 1], axis=1)
                total = _log_sum(ahead[-1])
                likely = np.exp(ahead + back - total)
                moved = np.zeros((3, 3))
                for i in range(n):
                    slope = np.eye(3)[tags[i]] - likely[i]
                    for feature in tokens[i]:
                        self.weights.climb(feature, slope)
                    if i:
                        moved[tags[i - 1], tags[i]] += 1
                        moved -= np.exp(ahead[i - 1][:, None] + move + emit[i] + back[i] - total)
                self.moves.climb("move", moved.ravel())
        return self

    def decode(self, tokens: Sequence[Sequence[str]]) -> list[int]:
        """The likeliest tags, by Viterbi."""
        emit, move = self._scores(tokens)
        best, before = emit[0], []
        for own in emit[1:]:
            paths = best[:, None] + move
            before.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        tags = [int(best.argmax())]
        for came in reversed(before):
            tags.append(int(came[tags[-1]]))
        return tags[::-1]


class SemiMarkov:
    """Whole spans of up to ``longest`` tokens get a type from 1; type 0 is a single token outside.

    ``spans`` of a sequence maps (first token, end) to the features of the span.
    """

    def __init__(self, types: int, longest: int):
        self.weights, self.longest = _Weights(types + 1), longest

    def _scores(self, spans: dict[tuple[int, int], Sequence[str]]) -> dict[tuple[int, int], np.ndarray]:
        scores = {}
        for (i, j), features in spans.items():
            scores[i, j] = own = self.weights.score(features)
            own[0] = own[0] if j == i + 1 else -np.inf
        return scores

    def fit(self, sequences: Sequence[tuple[int, dict[tuple[int, int], Sequence[str]], dict[tuple[int, int], int]]],
            passes: int = 5) -> SemiMarkov:
        """Each sequence is (tokens, spans, types of the labelled spans)."""
        for _ in range(passes):
            for n, spans, types in sequences:
                scores = self._scores(spans)
                ends, begins = defaultdict(list), defaultdict(list)
                for i, j in scores:
                    ends[j].append(i)
                    begins[i].append(j)
                ahead, back = np.zeros(n + 1), np.zeros(n + 1)
                for j in range(1, n + 1):
                    ahead[j] = _log_sum(np.concatenate([ahead[i] + scores[i, j] for i in ends[j]]))
                for i in range(n - 1, -1, -1):
                    back[i] = _log_sum(np.concatenate([back[j] + scores[i, j] for j in begins[i]]))
                inside = {k for i, j in types for k in range(i, j)}
                for (i, j), own in scores.items():
                    slope = -np.exp(ahead[i] + own + back[j] - ahead[n])
                    if (i, j) in types:
                        slope[types[i, j]] += 1
                    elif j == i + 1 and i not in inside:
                        slope[0] += 1
                    if np.abs(slope).max() > 1e-3:
                        for feature in spans[i, j]:
                            self.weights.climb(feature, slope)
        return self

    def decode(self, n: int, features: Callable[[int, int], tuple[str, ...]]) -> list[tuple[int, int, int]]:
        """(first token, end, type) of the likeliest spans, boundaries and types chosen together.

        ``features`` gives those of a span when its turn comes, so memory grows with the tokens only.
        """
        @lru_cache(maxsize=50_000)
        def top(own: tuple[str, ...], single: bool) -> tuple[float, int]:
            scores = self.weights.score(own)
            kind = int(scores.argmax()) if single else 1 + int(scores[1:].argmax())
            return float(scores[kind]), kind

        best: list[tuple[float, int, int]] = [(0.0, 0, 0)]
        for j in range(1, n + 1):
            best.append(max((best[i][0] + score, i, kind) for i in range(max(0, j - self.longest), j)
                            for score, kind in (top(features(i, j), j == i + 1),)))
        found, at = [], n
        while at:
            _, i, kind = best[at]
            if kind:
                found.append((i, at, kind))
            at = i
        return found[::-1]
