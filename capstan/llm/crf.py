"""A linear-chain conditional random field over binary word features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Weights of a fitted model."""

    labels: list[str]
    features: dict[str, int]
    emit: np.ndarray  # (features + 1, labels); the last row, of unknown features, is zero
    move: np.ndarray  # (labels, labels)

    def scores(self, words: list[list[str]]) -> np.ndarray:
        """Label scores of each word, given its features."""
        unknown = len(self.features)
        ids = [self.features.get(f, unknown) for fs in words for f in fs]
        sizes = np.array([len(fs) for fs in words])
        return np.add.reduceat(self.emit[ids], np.cumsum(sizes) - sizes) if len(words) else np.zeros((0, len(self.labels)))

    def decode(self, chains: list[list[list[str]]], cells: int = 1 << 20) -> list[np.ndarray]:
        """Best label index of every word, by Viterbi over chains of similar length at once."""
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(chains)
        while order:
            longest = max(1, len(chains[order[-1]]))
            batch, order = order[-max(1, cells // longest):], order[:-max(1, cells // longest)]
            scores = np.zeros((len(batch), longest, len(self.labels)))
            for row, i in enumerate(batch):
                scores[row, :len(chains[i])] = self.scores(chains[i])
            for row, path in zip(batch, self._best(scores, np.array([len(chains[i]) for i in batch]))):
                out[row] = path[:len(chains[row])]
        return out

    def _best(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        total = scores[:, 0]
        back = np.zeros(scores.shape, np.int8)
        same = np.arange(len(self.labels))
        for t in range(1, scores.shape[1]):
            paths = total[:, :, None] + self.move
            inside = (t < lengths)[:, None]
            back[:, t] = np.where(inside, paths.argmax(1), same)
            total = np.where(inside, paths.max(1) + scores[:, t], total)
        best = np.zeros(scores.shape[:2], np.int64)
        best[:, -1] = total.argmax(1)
        rows = np.arange(len(scores))
        for t in range(scores.shape[1] - 1, 0, -1):
            best[:, t - 1] = back[rows, t, best[:, t]]
        return best


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit_chain(chains: list[list[list[str]]], tags: list[list[str]], labels: list[str],
              rounds: int = 150, rate: float = 0.1, ridge: float = 0.02) -> Chain:
    """Maximise the penalised likelihood of tagged chains by adaptive gradient steps."""
    features = {f: i for i, f in enumerate(sorted({f for c in chains for fs in c for f in fs}))}
    k, width = len(labels), max(map(len, chains))
    model = Chain(labels, features, np.zeros((len(features) + 1, k)), np.zeros((k, k)))
    lengths = np.array(list(map(len, chains)))
    gold = np.zeros((len(chains), width, k))
    for i, ts in enumerate(tags):
        gold[i, np.arange(len(ts)), [labels.index(t) for t in ts]] = 1
    inside = np.arange(width) < lengths[:, None]
    ids = np.array([features[f] for c in chains for fs in c for f in fs])
    word = np.repeat(np.arange(int(lengths.sum())), [len(fs) for c in chains for fs in c])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (model.emit, model.move)]
    for turn in range(1, rounds + 1):
        scores = np.zeros(gold.shape)
        flat = np.zeros((int(lengths.sum()), k))
        np.add.at(flat, word, model.emit[ids])
        scores[inside] = flat
        ahead, behind = [scores[:, 0]], [np.zeros((len(chains), k))]
        for t in range(1, width):
            step = _sum_exp(ahead[-1][:, :, None] + model.move, 1) + scores[:, t]
            ahead.append(np.where(inside[:, t, None], step, ahead[-1]))
        for t in range(width - 1, 0, -1):
            step = _sum_exp(model.move + (scores[:, t] + behind[0])[:, None, :], 2)
            behind.insert(0, np.where(inside[:, t, None], step, behind[0]))
        whole = _sum_exp(ahead[-1], 1)
        each = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - whole[:, None, None]) * inside[:, :, None]
        emit = np.zeros_like(model.emit)
        np.add.at(emit, ids, (gold - each)[inside][word])
        move = np.zeros_like(model.move)
        for t in range(1, width):
            pair = np.exp(ahead[t - 1][:, :, None] + model.move + (scores[:, t] + behind[t])[:, None, :]
                          - whole[:, None, None])
            move += np.einsum("nab,n->ab", gold[:, t - 1, :, None] * gold[:, t, None, :] - pair, inside[:, t])
        for weights, slope, (first, second) in zip((model.emit, model.move), (emit, move), moments):
            slope -= ridge * weights
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weights += rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    model.emit[-1] = 0
    return model
