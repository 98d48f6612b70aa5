"""A linear-chain conditional random field over words, in numpy.

Every word has three features: its shape, its cue if it is one of some cue words, and
both of these for its two neighbors. So a word's score for a label is the sum of three
rows of small tables, picked by the code of the word, of the one before and of the one
after, and whole batches are scored by indexing.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

PUNCTUATION = ".,;:!?\"'()[]{}<>*|"
EDGE, UNKNOWN = "<edge>", "<other>"
RUNS = re.compile(r"([Xx])\1+")


def shape(word: str) -> str:
    """Digits as d, runs of capitals as X, runs of other letters as x; signs as they are."""
    marks = ("d" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c for c in word)
    return RUNS.sub(r"\1", "".join(marks))


class Tagger:
    """Labels the words of a sentence; label 0 means none of the kinds.

    ``sentences`` is the labelled table: lists of (word, kind or None) pairs. ``cues``
    gives lower-case words a feature of their own or one they share with others; a word with its
    punctuation goes before the bare word.
    """

    def __init__(self, sentences: list[list[tuple[str, str | None]]], cues: dict[str, str],
                 steps: int = 300, rate: float = 0.3, decay: float = 0.02):
        self.kinds = [None, *sorted({k for s in sentences for _, k in s if k})]
        self.cues = cues
        self.codes: dict[tuple[str, str], int] = {(EDGE, ""): 0, (UNKNOWN, ""): 1}
        words = [(self.features(w), kind) for s in sentences for w, kind in s]
        times = Counter(f for f, _ in words)
        # Ordinary words with a shape seen once stand for all the shapes never seen.
        for f, kind in words:
            if kind or times[f] > 1:
                self.codes.setdefault(f, len(self.codes))
        self.seen: dict[str, int] = {}
        self._train(sentences, steps, rate, decay)

    def features(self, word: str) -> tuple[str, str]:
        bare = word.strip(PUNCTUATION)
        return shape(bare), self.cues.get(word.lower(), self.cues.get(bare.lower(), ""))

    def code(self, word: str) -> int:
        """The word's row in the score tables; 1 for shapes that training never saw."""
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) > 500_000:
                self.seen.clear()
            found = self.seen[word] = self.codes.get(self.features(word), 1)
        return found

    def _emit(self, codes: np.ndarray) -> np.ndarray:
        """Scores by label for padded rows of codes whose first and last columns are edges."""
        return self.before[codes[:, :-2]] + self.own[codes[:, 1:-1]] + self.after[codes[:, 2:]]

    def _train(self, sentences, steps, rate, decay) -> None:
        """Maximize the labels' likelihood by gradient ascent with per-weight step sizes."""
        n, longest, k = len(sentences), max(map(len, sentences)), len(self.kinds)
        codes, gold = np.zeros((n, longest + 2), int), np.zeros((n, longest), int)
        here = np.zeros((n, longest), bool)
        for i, s in enumerate(sentences):
            codes[i, 1:len(s) + 1] = [self.code(w) for w, _ in s]
            gold[i, :len(s)] = [self.kinds.index(label) for _, label in s]
            here[i, :len(s)] = True
        self.before, self.own, self.after = (np.zeros((len(self.codes), k)) for _ in range(3))
        self.step = np.zeros((k, k))
        weights = [self.before, self.own, self.after, self.step]
        sums = [np.full_like(w, 1e-6) for w in weights]
        truth = np.eye(k)[gold] * here[..., None]
        pairs = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
        for _ in range(steps):
            emit = np.where(here[..., None], self._emit(codes), 0)
            # Forward and backward sums over all labelings, rescaled at every word.
            fwd, bwd = np.ones_like(emit), np.ones_like(emit)
            e, t = np.exp(emit - emit.max(axis=2, keepdims=True)), np.exp(self.step)
            for j in range(longest):
                fwd[:, j] = e[:, j] * (fwd[:, j - 1] @ t if j else 1)
                fwd[:, j] /= fwd[:, j].sum(axis=1, keepdims=True)
            for j in range(longest - 2, -1, -1):
                nxt = (e[:, j + 1] * bwd[:, j + 1]) @ t.T
                bwd[:, j] = np.where(here[:, j + 1, None], nxt / nxt.sum(axis=1, keepdims=True), 1)
            p = fwd * bwd
            p *= here[..., None] / p.sum(axis=2, keepdims=True)
            both = fwd[:, :-1, :, None] * t * (e[:, 1:] * bwd[:, 1:])[:, :, None, :]
            both *= (here[:, 1:] / both.sum(axis=(2, 3)))[..., None, None]
            off, slopes = truth - p, [np.zeros_like(w) for w in weights]
            for slope, at in zip(slopes, (codes[:, :-2], codes[:, 1:-1], codes[:, 2:])):
                np.add.at(slope, at[here], off[here])
            slopes[3] += pairs - both.sum(axis=(0, 1))
            for w, s, g in zip(weights, sums, slopes):
                g -= decay * w
                s += g * g
                w += rate * g / np.sqrt(s)

    def quiet(self) -> tuple[np.ndarray, float]:
        """Bounds that prove a sentence free of kinds.

        The sum of the table's entries for a word and its neighbors bounds what labeling
        the word can gain, its share of the transitions included, up to the returned slack.
        """
        t, gain = self.step - self.step[0, 0], (lambda w: (w[:, 1:] - w[:, :1]).max(axis=1))
        inner = max(0.0, t[1:, 1:].max())
        border = max(0.0, t[0, 1:].max() + t[1:, 0].max(), t[0, 1:].max(), t[1:, 0].max())
        return np.stack([gain(self.before), gain(self.own), gain(self.after)]), max(inner, border)

    def decode(self, rows: list[list[int]]) -> list[np.ndarray]:
        """The best labels of each sentence, given as codes: Viterbi on a padded batch."""
        length = np.array([len(r) for r in rows])
        codes = np.zeros((len(rows), length.max() + 2), int)
        for i, r in enumerate(rows):
            codes[i, 1:len(r) + 1] = r
        emit = self._emit(codes)
        best, back = emit[:, 0], np.zeros(emit.shape, np.int8)
        ends = np.zeros((len(rows), len(self.kinds)))
        ends[length == 1] = best[length == 1]
        for j in range(1, emit.shape[1]):
            paths = best[:, :, None] + self.step
            back[:, j] = paths.argmax(axis=1)
            best = paths.max(axis=1) + emit[:, j]
            ends[length == j + 1] = best[length == j + 1]
        found = []
        for i, n in enumerate(length):
            label = int(ends[i].argmax())
            labels = np.zeros(n, int)
            for j in range(n - 1, -1, -1):
                labels[j] = label
                label = back[i, j, label]
            found.append(labels)
        return found
