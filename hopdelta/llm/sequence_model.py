"""A linear-chain conditional random field in numpy: fitting and batched Viterbi."""

from dataclasses import dataclass

import numpy as np


@dataclass
class SequenceModel:
    """Weights of (feature, label) and of (label, next label); row 0 of ``emission`` is all zero."""

    features: dict[str, int]
    labels: list[str]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, tokens: list[list[str]]) -> np.ndarray:
        """Each token's score for each label; unknown features count nothing."""
        numbers = [[self.features.get(f, 0) for f in token] for token in tokens]
        return self.emission[np.array(numbers)].sum(1)

    def decode_long(self, scores: np.ndarray, real: np.ndarray) -> np.ndarray:
        """The best label of every row of ``scores``; rows that aren't ``real`` part sequences and get label 0.

        A row whose label 0 is so much better than any other that no neighbours could
        outweigh it has that label on the best path.  It cuts its sequence in two exactly,
        so only the short runs between such rows need the search for the best path.
        """
        move = self.transition
        #: The most that label l can gain over label 0 through its neighbours, or through one at a sequence's end.
        gain = np.maximum((move - move[:, :1]).max(0), 0) + np.maximum((move - move[:1]).max(1), 0)
        sure = ~real | (scores[:, :1] - scores > gain)[:, 1:].all(1)
        edges = np.flatnonzero(np.diff(np.concatenate(([1], sure, [1]))))
        starts, ends = edges[::2], edges[1::2]
        # Neighbours outside a run have label 0, if they are in the same sequence.
        bounded, inside = np.concatenate((real, [False])), scores.copy()
        inside[starts] += move[0] * bounded[starts - 1, None]
        inside[ends - 1] += move[:, 0] * bounded[ends, None]
        labels, alone = np.zeros(len(scores), np.int16), ends - starts == 1
        labels[starts[alone]] = inside[starts[alone]].argmax(1)
        longer = list(zip(starts[~alone].tolist(), ends[~alone].tolist(), strict=True))
        for (a, b), found in zip(longer, self.decode([inside[a:b] for a, b in longer]), strict=True):
            labels[a:b] = found
        return labels

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each sequence of token scores, all sequences at once."""
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in order])
        flat = np.concatenate([sequences[i] for i in order]) if order else np.empty((0, len(self.labels)))
        starts = np.cumsum(lengths) - lengths
        best, back = flat[starts] if order else flat, np.zeros(flat.shape, np.int16)
        ends = np.empty((len(order), len(self.labels)))
        for t in range(1, int(lengths[0]) if order else 0):
            active = int(np.searchsorted(-lengths, -t))
            ends[active : len(best)] = best[active:]
            paths = best[:active, :, None] + self.transition
            back[starts[:active] + t] = paths.argmax(1)
            best = paths.max(1) + flat[starts[:active] + t]
        ends[: len(best)] = best
        labels = np.zeros(len(flat), np.int16)
        now = ends.argmax(1)
        for t in range(int(lengths[0]) - 1 if order else -1, -1, -1):
            active = int(np.searchsorted(-lengths, -t))
            at = starts[:active] + t
            labels[at] = now[:active]
            now[:active] = back[at, now[:active]]
        out: list[np.ndarray] = [labels[:0]] * len(order)
        for i, start, length in zip(order, starts, lengths, strict=True):
            out[i] = labels[start : start + length]
        return out


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def fit_sequences(
    rows: list[tuple[list[list[str]], list[str]]], rounds: int = 150, decay: float = 0.01
) -> SequenceModel:
    """Fit by adaptive gradient steps on the exact log-likelihood (forward-backward).

    A row has the features of each token, as many for each, and the labels.
    """
    labels = sorted({label for _, tags in rows for label in tags})
    names = {f: i for i, f in enumerate(sorted({f for tokens, _ in rows for token in tokens for f in token}), 1)}
    size, length, k = len(rows), max(len(tags) for _, tags in rows), len(labels)
    x = np.zeros((size, length, len(rows[0][0][0])), int)
    y, real = np.zeros((size, length), int), np.zeros((size, length), bool)
    for i, (tokens, tags) in enumerate(rows):
        x[i, : len(tags)] = [[names[f] for f in token] for token in tokens]
        y[i, : len(tags)] = [labels.index(tag) for tag in tags]
        real[i, : len(tags)] = True
    follows = real[:, 1:]
    gold, gold_next = np.zeros((size, length, k)), np.zeros((k, k))
    gold[np.nonzero(real) + (y[real],)] = 1
    np.add.at(gold_next, (y[:, :-1][follows], y[:, 1:][follows]), 1)
    model = SequenceModel(names, labels, np.zeros((len(names) + 1, k)), np.zeros((k, k)))
    seen = [np.full_like(model.emission, 1e-6), np.full_like(model.transition, 1e-6)]
    for _ in range(rounds):
        e, move = model.emission[x].sum(2), model.transition
        forward, backward = e.copy(), np.zeros_like(e)
        for t in range(1, length):
            step = log_sum(forward[:, t - 1, :, None] + move, 1) + e[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = log_sum(move + (e[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = log_sum(forward[:, -1], 1)[:, None, None]
        token = np.exp(forward + backward - total) * real[..., None]
        pairs = forward[:, :-1, :, None] + move + (e[:, 1:] + backward[:, 1:])[:, :, None] - total[..., None]
        slopes = [-decay * model.emission, gold_next - (np.exp(pairs) * follows[..., None, None]).sum((0, 1)) - decay * move]
        np.add.at(slopes[0], x, (gold - token)[:, :, None])
        for weights, slope, past in zip((model.emission, model.transition), slopes, seen, strict=True):
            past += slope**2
            weights += 0.3 * slope / np.sqrt(past)
        model.emission[0] = 0
    return model
