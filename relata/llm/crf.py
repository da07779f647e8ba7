"""A small linear-chain conditional random field in numpy.

Sequences are padded into batches, so training and Viterbi decoding handle
all sequences of a batch at once and loop over positions only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """Label names, feature columns, and the learned weights."""

    labels: tuple[str, ...]
    columns: dict[str, int]
    emit: np.ndarray  # features x labels; the last row belongs to padding and unknown features
    move: np.ndarray  # label x next label
    first: np.ndarray

    def rows(self, sequences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers (sequence x position x feature) and sequence lengths."""
        lengths = np.array([len(s) for s in sequences])
        width = max((len(f) for s in sequences for f in s), default=1)
        rows = np.full((len(sequences), int(lengths.max(initial=1)), width), len(self.columns))
        for i, sequence in enumerate(sequences):
            for t, features in enumerate(sequence):
                rows[i, t, :len(features)] = [self.columns.get(f, len(self.columns)) for f in features]
        return rows, lengths

    def decode(self, sequences: list[list[list[str]]]) -> list[list[str]]:
        """The likeliest labels of every sequence (Viterbi)."""
        if not sequences:
            return []
        rows, lengths = self.rows(sequences)
        scores = self.emit[rows].sum(axis=2)
        best = scores[:, 0] + self.first
        back = np.zeros(scores.shape, np.int64)
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.move
            back[:, t] = paths.argmax(axis=1)
            live = (t < lengths)[:, None]
            best = np.where(live, paths.max(axis=1) + scores[:, t], best)
            back[:, t] = np.where(live, back[:, t], np.arange(len(self.labels)))
        label = best.argmax(axis=1)
        found = np.empty(scores.shape[:2], np.int64)
        for t in range(scores.shape[1] - 1, -1, -1):
            found[:, t] = label
            label = back[np.arange(len(label)), t, label]
        return [[self.labels[x] for x in own[:n]] for own, n in zip(found, lengths)]


def train(sequences: list[list[list[str]]], truth: list[list[str]], steps: int = 150, rate: float = 0.3,
          penalty: float = 0.02) -> ChainModel:
    """Fit by full-batch gradient steps (Adagrad) on the penalised log-likelihood."""
    labels = tuple(sorted({x for own in truth for x in own}, key=lambda x: (x != "O", x)))
    columns = {f: i for i, f in enumerate(sorted({f for s in sequences for fs in s for f in fs}))}
    n = len(labels)
    emit, move, first = np.zeros((len(columns) + 1, n)), np.zeros((n, n)), np.zeros(n)
    rows, lengths = ChainModel(labels, columns, emit, move, first).rows(sequences)
    live = np.arange(rows.shape[1]) < lengths[:, None]
    gold = np.zeros(rows.shape[:2], np.int64)
    for i, own in enumerate(truth):
        gold[i, :len(own)] = [labels.index(x) for x in own]
    one_hot = np.eye(n)[gold] * live[:, :, None]
    seen_moves = np.einsum("sta,stb->ab", one_hot[:, :-1], one_hot[:, 1:])
    sizes = [np.full_like(w, 1e-6) for w in (emit, move, first)]

    def fold(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

    for _ in range(steps):
        scores = emit[rows].sum(axis=2)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + first
        for t in range(1, scores.shape[1]):
            new = fold(ahead[:, t - 1, :, None] + move, 1) + scores[:, t]
            ahead[:, t] = np.where(live[:, t, None], new, ahead[:, t - 1])
        for t in range(scores.shape[1] - 2, -1, -1):
            new = fold(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(live[:, t + 1, None], new, 0)
        total = fold(ahead[:, -1], 1)[:, None, None]
        here = np.exp(np.minimum(ahead + behind - total, 0)) * live[:, :, None]
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :] - total[..., None])
        pairs *= live[:, 1:, None, None]
        slope = np.zeros_like(emit)
        np.add.at(slope, rows, (one_hot - here)[:, :, None, :])
        slope[-1] = 0
        slopes = slope, seen_moves - pairs.sum(axis=(0, 1)), (one_hot - here)[:, 0].sum(axis=0)
        for weights, size, up in zip((emit, move, first), sizes, slopes):
            up = up - penalty * weights
            size += up * up
            weights += rate * up / np.sqrt(size)
    return ChainModel(labels, columns, emit, move, first)
