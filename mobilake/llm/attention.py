"""A small causal self-attention model over subword classes, in numpy."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

HALF = 16  # a window is two halves: context, then the positions it scores
WIDTH = 16
SLOTS = 1024
START, PAD = SLOTS, SLOTS + 1  # inputs beside the frequent pieces
PARTS = 8  # classes are foretold in two steps: one of so many equal parts, the first half for word starts, then a class in it


@dataclass
class Vocabulary:
    """Pieces by frequency: inputs are the frequent ones, outputs are classes that are all word starts or all continuations."""

    slot: np.ndarray  # piece -> input row
    group: np.ndarray  # piece -> output class
    within: np.ndarray  # piece -> log probability inside its class
    starts: np.ndarray  # class -> 1 if its pieces begin a word

    @classmethod
    def build(cls, counts: np.ndarray, begins: np.ndarray, single: int = 96, shared: int = 8) -> Vocabulary:
        order = np.argsort(-counts, kind="stable")
        slot = np.full(len(counts), SLOTS - 1)
        slot[order[: SLOTS - 1]] = np.arange(min(SLOTS - 1, len(order)))
        group, first = np.zeros(len(counts), np.int64), 0
        for kind in (True, False):
            own = order[begins[order] == kind]
            group[own[:single]] = first + np.arange(len(own[:single]))
            mass = np.cumsum(counts[own[single:]] + 0.5)
            group[own[single:]] = first + single + np.minimum(shared - 1, (mass / mass[-1] * shared).astype(int)) if len(mass) else 0
            first += single + shared
        smooth = counts + 0.5
        within = np.log(smooth / np.bincount(group, smooth, minlength=first)[group])
        return cls(slot, group, within, (np.arange(first) < single + shared).astype(np.float32))

    @property
    def classes(self) -> int:
        return len(self.starts)


def initial(seed: int, classes: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    return {"embed": normal(SLOTS + 2, WIDTH), "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH), "value": normal(WIDTH, WIDTH),
            "out": np.zeros((WIDTH, classes), np.float32), "part": np.zeros((WIDTH, PARTS), np.float32), "near": np.zeros(2 * HALF, np.float32)}


class _Foretold:
    """The classes that follow some positions: what to learn about them, or how likely they were."""

    def __init__(self, after: np.ndarray):
        """``after`` holds the log odds of each class after each input."""
        self.width = after.shape[1] // PARTS
        self.parts = np.log(np.exp(after.astype(np.float64)).reshape(len(after), PARTS, -1).sum(axis=2)).astype(np.float32)
        self.inside = [np.ascontiguousarray(after[:, k * self.width : (k + 1) * self.width]) for k in range(PARTS)]

    def _chances(self, context: np.ndarray, out: np.ndarray, odds: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        e = context @ out
        e += odds.take(inputs, axis=0)
        np.exp(np.minimum(e, 60, out=e), out=e)
        return e, e @ np.ones(e.shape[1], np.float32)

    def _by_part(self, classes: np.ndarray):
        """An order in which positions lie by the part of their class, the parts, and each part's stretch with its columns."""
        part = (classes // self.width).astype(np.int8)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(PARTS + 1))
        stretches = [(k, slice(a, b), slice(k * self.width, (k + 1) * self.width)) for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        return order, part[order], stretches

    def slopes(self, w: dict, context: np.ndarray, inputs: np.ndarray, classes: np.ndarray, share: float) -> tuple[dict, np.ndarray]:
        """Slopes of the mean log loss for the output weights and for the context; ``share`` is the weight of a position."""
        order, part, stretches = self._by_part(classes)
        context, inputs, classes, at = context.take(order, axis=0), inputs[order], classes[order] % self.width, np.arange(len(order))
        e, total = self._chances(context, w["part"], self.parts, inputs)
        e *= (share / total)[:, None]
        e[at, part] -= share
        slope, back = {"part": context.T @ e, "out": np.zeros_like(w["out"])}, e @ w["part"].T
        for k, own, columns in stretches:
            e, total = self._chances(context[own], w["out"][:, columns], self.inside[k], inputs[own])
            e *= (share / total)[:, None]
            e[at[: len(e)], classes[own]] -= share
            slope["out"][:, columns] = context[own].T @ e
            back[own] += e @ w["out"][:, columns].T
        out = np.empty_like(back)
        out[order] = back
        return slope, out

    def log_chances(self, w: dict, context: np.ndarray, inputs: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each class, and that any word start follows."""
        order, part, stretches = self._by_part(classes)
        context, inputs, classes, at = context.take(order, axis=0), inputs[order], classes[order] % self.width, np.arange(len(order))
        e, total = self._chances(context, w["part"], self.parts, inputs)
        found = np.stack([e[at, part] / total, e[:, : PARTS // 2].sum(axis=1) / total])
        for k, own, columns in stretches:
            e, total = self._chances(context[own], w["out"][:, columns], self.inside[k], inputs[own])
            found[0, own] *= e[at[: len(e)], classes[own]] / total
        out = np.empty_like(found)
        out[:, order] = np.log(found)
        return out[0], out[1]


def windows(pieces: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid end to end, cut into consecutive windows of ``2 * HALF`` inputs and the classes that follow them.

    Every piece follows once.  A text's last window is filled up with ``PAD`` and class -1.
    """
    size = 2 * HALF
    top = np.concatenate([[0], np.cumsum(-(-lengths // size))]) * size
    at = np.arange(len(pieces)) + np.repeat(top[:-1] - np.cumsum(lengths) + lengths, lengths)
    inputs, targets = np.full(top[-1], PAD), np.full(top[-1], -1)
    inputs[at[1:]] = vocabulary.slot[pieces[:-1]]
    inputs[top[:-1]] = START
    targets[at] = vocabulary.group[pieces]
    return inputs.reshape(-1, size), targets.reshape(-1, size)


def train(
    weights: dict, after: np.ndarray, parts: Iterable[tuple[np.ndarray, np.ndarray]], batch: int = 256, rate: float = 0.01, seed: int = 0
) -> tuple[dict, int]:
    """New weights after one pass of Adam over all ``windows``, which come in parts, and the number of windows.

    ``after`` holds the log odds of each class after each input; attention learns what the context adds.
    """
    w = {k: v.copy() for k, v in weights.items()}
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    n, scale, seen = 2 * HALF, WIDTH**-0.5, 0
    gap = np.arange(n)[:, None] - np.arange(n)[None, :]
    later = np.where(gap < 0, -1e9, 0).astype(np.float32)
    flat = lambda z: z.reshape(-1, z.shape[-1])
    rng = np.random.default_rng(seed)

    def batches():
        for inputs, targets in parts:
            order = rng.permutation(len(inputs))
            size = min(batch, max(16, len(order) // 64))  # a little text still gives several steps
            for at in range(0, len(order), size):
                yield inputs[order[at : at + size]], targets[order[at : at + size]]

    foretold = _Foretold(after)
    for step, (x, y) in enumerate(batches(), 1):
        seen += len(x)
        inputs = x.ravel()
        real = np.flatnonzero(y.ravel() >= 0)
        e = w["embed"].take(x, axis=0)
        q, k, v = (e @ w[name] for name in ("query", "key", "value"))
        q *= scale
        a = q @ k.transpose(0, 2, 1)
        a += w["near"][np.abs(gap)] + later
        np.exp(np.minimum(a, 60, out=a), out=a)
        a /= (a @ np.ones(n, np.float32))[..., None]
        c = a @ v
        slope, back = foretold.slopes(w, flat(c)[real], inputs[real], y.ravel()[real], 1 / len(real))
        dc = np.zeros_like(c)
        flat(dc)[real] = back
        ds = dc @ v.transpose(0, 2, 1)
        ds -= (c * dc).sum(axis=-1, keepdims=True)
        ds *= a
        dq, dk, dv = ds @ k * scale, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dc
        slope |= {"query": flat(e).T @ flat(dq), "key": flat(e).T @ flat(dk), "value": flat(e).T @ flat(dv),
                  "near": np.bincount(np.abs(gap).ravel(), ds.sum(axis=0).ravel(), minlength=2 * HALF), "embed": np.zeros_like(w["embed"])}
        back = flat(dq) @ w["query"].T
        back += flat(dk) @ w["key"].T
        back += flat(dv) @ w["value"].T
        for column, own in enumerate(np.ascontiguousarray(back.T)):
            slope["embed"][:, column] = np.bincount(inputs, own, minlength=len(w["embed"]))
        for name, g in slope.items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            spread[name] = 0.99 * spread[name] + 0.01 * g * g
            w[name] -= (rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w, seen


class Scorer:
    """Log probabilities of pieces under trained weights, for many windows at once."""

    def __init__(self, weights: dict, after: np.ndarray, vocabulary: Vocabulary):
        e = weights["embed"]
        self.query, self.key, self.value = (np.ascontiguousarray(e @ weights[k]) for k in ("query", "key", "value"))
        self.query /= np.sqrt(WIDTH)
        gap = np.arange(HALF, 2 * HALF)[:, None] - np.arange(2 * HALF)[None, :]
        self.near = np.where(gap >= 0, weights["near"][np.abs(gap)], -1e9).astype(np.float32)
        self.hidden = np.where(np.arange(SLOTS + 2) == PAD, -1e9, 0).astype(np.float32)
        self.weights, self.foretold, self.vocabulary = weights, _Foretold(after), vocabulary

    def score(self, pieces: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For texts laid end to end: log probability of each piece, and that a word starts there.

        Windows overlap by half: each position is scored once, with the half before it as context.
        """
        rows = -(-lengths // HALF)
        top = np.concatenate([[0], np.cumsum(rows + 1)])  # one padded row before each text
        begin = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        at = np.arange(len(pieces)) - np.repeat(begin, lengths) + np.repeat((top[:-1] + 1) * HALF, lengths)
        inputs = np.full(top[-1] * HALF, PAD)
        inputs[at[:-1] + 1 if len(at) > 1 else []] = self.vocabulary.slot[pieces[:-1]]
        inputs[(top[:-1] + 1) * HALF] = START
        inputs[top[1:-1] * HALF] = PAD
        targets = np.zeros(len(inputs), np.int64)
        targets[at] = self.vocabulary.group[pieces]
        inputs, targets = inputs.reshape(-1, HALF), targets.reshape(-1, HALF)
        chance, start = np.zeros(inputs.shape, np.float32), np.zeros(inputs.shape, np.float32)
        used = np.setdiff1d(np.arange(top[-1]), top[:-1])
        for part in np.array_split(used, max(1, len(used) // 512)):
            both = np.concatenate([inputs[part - 1], inputs[part]], axis=1)
            a = self.query[inputs[part]] @ self.key[both].transpose(0, 2, 1)
            a += self.near
            a += self.hidden[both][:, None, :]
            np.exp(np.minimum(a, 60, out=a), out=a)
            c = a @ self.value[both]
            c /= a.sum(axis=-1, keepdims=True)
            own = self.foretold.log_chances(self.weights, c.reshape(-1, WIDTH), inputs[part].ravel(), targets[part].ravel())
            chance[part], start[part] = (x.reshape(-1, HALF) for x in own)
        return chance.ravel()[at] + self.vocabulary.within[pieces], start.ravel()[at].astype(np.float64)
