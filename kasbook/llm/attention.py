"""A small causal self-attention model over classes of subwords, in numpy.

Frequent subwords are classes of their own and the others share classes.  The model gives
the class of the next subword from the ones before it; how likely a subword is within its
class, after a subword of a given class, comes from counts over the corpus.  Classes lie in
groups; the model first gives the group and then the class in it, which takes few exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WIDTH, CONTEXT, OVERLAP = 16, 24, 4
INPUTS, GROUPS = 1024, 16
CLASSES = GROUPS * GROUPS
PAIRED = 8192  # most frequent subwords, whose counts depend on the class before
_ALONE = CLASSES - 16
BATCH, STEPS = 128, 2000  # windows of a step, and steps that a fit takes at least
SHAPES = {"embed": (INPUTS, WIDTH), "place": (CONTEXT, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
          "mix": (WIDTH, WIDTH), "out": (GROUPS + 1, WIDTH, GROUPS), "bias": (GROUPS + 1, GROUPS)}


@dataclass
class AttentionModel:
    inputs: np.ndarray  # input number of each subword
    classes: np.ndarray  # class of each subword
    columns: np.ndarray  # column of each subword in ``within``: its own, or that of its class
    alone: np.ndarray  # log10 probability of each subword in its column, 0 where it has its own
    within: np.ndarray  # log10 probability of each column in its class, by the class before
    weights: dict[str, np.ndarray]

    def score(self, tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence; each starts with a begin mark that is not scored."""
        owner, first = windows(begins)
        totals = np.zeros(len(begins) - 1)
        inputs, classes = self.inputs.take(tokens), self.classes.take(tokens)
        for at in range(0, len(owner), BATCH):
            who = owner[at:at + BATCH]
            index, real = window_places(begins, who, first[at:at + BATCH])
            states, some = forward(self.weights, inputs.take(index))[0], np.flatnonzero(real)
            before = index.ravel().take(some)
            after = classes.take(before + 1)
            log = class_logs(self.weights, states.reshape(-1, WIDTH).take(some, axis=0), after) / np.float32(np.log(10))
            token = tokens.take(before + 1)
            log += self.within[classes.take(before), self.columns.take(token)] + self.alone.take(token)
            totals += np.bincount(who.take(some // CONTEXT), log, len(totals))
        return totals


def windows(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each window and the place in it where the window starts.

    A sequence is read in overlapping windows.  A window predicts the subwords that the one
    before did not, so each is predicted once and with at least ``OVERLAP`` before it.
    """
    sizes, step = np.diff(begins) - 1, CONTEXT - OVERLAP  # predicted subwords
    count = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - CONTEXT) // step), 0), 0)
    owner = np.repeat(np.arange(len(sizes)), count)
    return owner, (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * step


def window_places(begins: np.ndarray, owner: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of every place of the windows, and whether the window predicts the subword after it."""
    place = first[:, None] + np.arange(CONTEXT)
    real = place < (np.diff(begins) - 1)[owner][:, None]
    return begins[owner][:, None] + np.where(real, place, 0), real & ((np.arange(CONTEXT) >= OVERLAP) | (first == 0)[:, None])


_LATER = (np.tri(CONTEXT, dtype=np.float32) - 1) * np.float32(1e30)  # hides the places after each
_IN_GROUP = np.eye(GROUPS, dtype=np.float32)
_CELLS = np.arange(INPUTS * WIDTH).reshape(INPUTS, WIDTH)  # places of each input's numbers
_SAFE = 60  # exponents up to here neither overflow nor vanish


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``x @ w`` for a stack of matrices ``x`` as one product."""
    return (x.reshape(-1, x.shape[-1]) @ w).reshape(*x.shape[:-1], w.shape[-1])


def _bounded(z: np.ndarray) -> bool:
    """Whether exponentials of ``z`` can be summed as they are."""
    return not z.size or -_SAFE < z.min() <= z.max() < _SAFE


def _sums(z: np.ndarray) -> np.ndarray:
    """Row sums, one to a row."""
    return _times(z, np.ones((z.shape[-1], 1), np.float32))


def _joint(w: dict[str, np.ndarray]) -> np.ndarray:
    """What turns states into keys that meet states, not queries, and into values already mixed."""
    return np.concatenate([w["key"] @ w["query"].T, w["value"] @ w["mix"]], axis=1)


def forward(w: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The state after every place of windows of inputs, and what the gradient needs."""
    x = w["embed"].take(inputs, axis=0)
    x += w["place"]
    joint = _joint(w)
    both = _times(x, joint)
    k, v = both[..., :WIDTH], both[..., WIDTH:]
    a = x @ np.ascontiguousarray(k.transpose(0, 2, 1))
    bounded = _bounded(a)
    a += _LATER
    if not bounded:
        a -= a.max(axis=2, keepdims=True)
    np.exp(a, out=a)
    total = _sums(a)
    m = a @ v
    m /= total
    return x + m, (x, k, v, a, m, total, joint)


def _choices(w: dict[str, np.ndarray], h: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, ...]:
    """States ordered by the group of the class that follows, with the two choices that give the class.

    Returns the order, the ordered states and groups, where each group begins, the logits of all
    groups and then of all classes within them, and the places of the picks in those.
    """
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    group, member = np.divmod(classes[order], GROUPS)
    h, borders = h.take(order, axis=0), np.searchsorted(group, np.arange(GROUPS + 1))
    z = np.empty((2, len(h), GROUPS), np.float32)
    np.matmul(h, w["out"][GROUPS], out=z[0])
    for g in range(GROUPS):
        np.matmul(h[borders[g]:borders[g + 1]], w["out"][g], out=z[1, borders[g]:borders[g + 1]])
    z[0] += w["bias"][GROUPS]
    z[1] += w["bias"].take(group, axis=0)
    if not _bounded(z):
        z -= z.max(axis=2, keepdims=True)
    return order, h, group, borders, z.reshape(-1, GROUPS), np.arange(0, z.size, GROUPS) + np.concatenate([group, member])


def class_logs(w: dict[str, np.ndarray], h: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural log probability of a class after every state."""
    order, _, _, _, z, picks = _choices(w, h.reshape(-1, WIDTH), classes.ravel())
    chosen = z.take(picks)
    chosen -= np.log(_sums(np.exp(z, out=z))[:, 0])
    logs = np.empty(classes.size, np.float32)
    logs[order] = chosen[:len(order)] + chosen[len(order):]
    return logs.reshape(classes.shape)


def gradient(w: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean loss over the ``real`` places of the windows."""
    h, (x, k, v, a, m, total, joint) = forward(w, inputs)
    a /= total
    flat = lambda t: t.reshape(-1, t.shape[-1])
    g = {"out": np.empty_like(w["out"]), "bias": np.empty_like(w["bias"])}
    some = np.flatnonzero(real)
    order, states, group, borders, p, picks = _choices(w, flat(h).take(some, axis=0), classes.ravel().take(some))
    np.exp(p, out=p)
    p /= _sums(p) * np.float32(len(some))
    p.reshape(-1)[picks] -= np.float32(1 / max(len(some), 1))
    top, inner = p[:len(some)], p[len(some):]
    g["out"][GROUPS], g["bias"][GROUPS] = states.T @ top, np.ones(len(some), np.float32) @ top
    g["bias"][:GROUPS] = _IN_GROUP.take(group, axis=0).T @ inner
    d = top @ w["out"][GROUPS].T
    for n in range(GROUPS):
        rows = slice(borders[n], borders[n + 1])
        np.matmul(states[rows].T, inner[rows], out=g["out"][n])
        d[rows] += inner[rows] @ w["out"][n].T
    dh = np.zeros_like(h)
    flat(dh)[some[order]] = d
    # A row of ``a`` times its own gradient adds up to what the state's gradient has along ``m``.
    ds = dh @ np.ascontiguousarray(v.transpose(0, 2, 1))
    ds -= _sums(dh * m)
    ds *= a
    back = np.empty((*h.shape[:2], 2 * WIDTH), np.float32)
    np.matmul(ds.transpose(0, 2, 1), x, out=back[..., :WIDTH])
    np.matmul(a.transpose(0, 2, 1), dh, out=back[..., WIDTH:])
    dx = ds @ k
    dx += dh
    dx += _times(back, joint.T)
    keys, values = np.split(flat(x).T @ flat(back), 2, axis=1)
    g["key"], g["query"] = keys @ w["query"], keys.T @ w["key"]
    g["value"], g["mix"] = values @ w["mix"].T, w["value"].T @ values
    g["place"] = dx.sum(0)
    cells = _CELLS.take(inputs, axis=0)
    g["embed"] = np.bincount(cells.ravel(), dx.ravel(), _CELLS.size).astype(np.float32).reshape(_CELLS.shape)
    return g


def subword_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input number, class and column of every subword from its count."""
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(counts), np.int64)
    rank[order] = np.arange(len(counts))
    rest = order[_ALONE:]
    mass = np.cumsum(counts[rest] + 0.1) / (counts[rest] + 0.1).sum()
    classes = np.minimum(rank, _ALONE)
    classes[rest] += np.minimum((mass * (CLASSES - _ALONE)).astype(np.int64), CLASSES - _ALONE - 1)
    return np.minimum(rank, INPUTS - 1), classes, np.where(rank < PAIRED, rank, PAIRED + classes)


def named(values: np.ndarray) -> dict[str, np.ndarray]:
    """The weights by name, as views of one flat array."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES.values()])
    return {n: part.reshape(shape) for (n, shape), part in zip(SHAPES.items(), np.split(values, ends[:-1]))}


def first_state(seed: int = 0) -> np.ndarray:
    """Random weights, and the two running means that a fit keeps of their gradients."""
    size = sum(int(np.prod(shape)) for shape in SHAPES.values())
    state = np.zeros((3, size), np.float32)
    state[0] = np.random.default_rng(seed).normal(0, WIDTH ** -0.5, size)
    weights = named(state[0])
    weights["place"] *= np.float32(0.1)
    weights["bias"][:] = 0
    return state


def fit(state: np.ndarray, texts: Iterator[tuple[np.ndarray, np.ndarray]], kinds: tuple[np.ndarray, ...],
        passes: int = 1, part: int = 0, parts: int = 1) -> tuple[np.ndarray, int]:
    """Carry a fit on over one of ``parts`` shares of the windows; the new state and the windows read.

    ``texts`` gives subwords and where each sequence begins.  Over all parts every window
    is read ``passes`` times.
    """
    state, seen, step = state.copy(), 0, STEPS * part // parts
    w, rate = named(state[0]), 0.02 * min(1.0, 2 - (2 * part + 1) / parts)
    for inputs, classes, real in _batches(texts, kinds, passes, part, parts):
        g = gradient(w, inputs, classes, real)
        g, step, seen = np.concatenate([g[n].ravel() for n in SHAPES]), step + 1, seen + len(inputs)
        state[1] += np.float32(0.1) * (g - state[1])  # Adam
        state[2] += np.float32(0.01) * (g * g - state[2])
        scale = np.sqrt(state[2] / np.float32(1 - 0.99 ** step)) + np.float32(1e-8)
        state[0] -= np.float32(rate / (1 - 0.9 ** step)) * state[1] / scale
    return state, seen


def _batches(texts: Iterator[tuple[np.ndarray, np.ndarray]], kinds: tuple[np.ndarray, ...],
             passes: int, part: int, parts: int) -> Iterator[list[np.ndarray]]:
    """Inputs, next classes and predicted places of the windows of a part, ``BATCH`` at a time."""
    left: list[np.ndarray] = []
    for tokens, begins in texts:
        owner, first = windows(begins)
        order, visits = np.random.default_rng(len(owner)).permutation(len(owner)), len(owner) * passes
        low, high = visits * part // parts, visits * (part + 1) // parts
        for at in range(low, high, 64 * BATCH):
            some = order[np.arange(at, min(at + 64 * BATCH, high)) % len(order)]
            index, real = window_places(begins, owner[some], first[some])
            more = [kinds[0][tokens[index]], kinds[1][tokens[index + 1]], real]
            left = [np.concatenate(pair) for pair in zip(left, more)] if left else more
            whole = len(left[0]) // BATCH * BATCH
            for k in range(0, whole, BATCH):
                yield [x[k:k + BATCH] for x in left]
            left = [x[whole:] for x in left]
    if left and len(left[0]):
        yield left


def attention_model(weights: np.ndarray, kinds: tuple[np.ndarray, np.ndarray, np.ndarray], counts: np.ndarray,
                    pairs: np.ndarray) -> AttentionModel:
    """A model from fitted weights and corpus counts.

    ``kinds`` comes from :func:`subword_classes`.  ``counts`` has the corpus count of every
    subword and ``pairs`` that of every column after every class.  They give the
    probabilities within the classes; no subword gets probability 0.
    """
    inputs, classes, columns = kinds
    smooth = counts + 0.1
    share = smooth / np.bincount(classes, smooth, CLASSES)[classes]
    owner, prior = np.zeros(PAIRED + CLASSES, np.int64), np.bincount(columns, share, PAIRED + CLASSES)
    owner[columns] = classes
    within = np.empty(pairs.shape, np.float32)
    for before, row in enumerate(pairs):
        within[before] = np.log10((row + 20 * prior + 1e-30) / (np.bincount(owner, row, CLASSES) + 20)[owner])
    alone = np.log10(share / prior[columns]).astype(np.float32)
    return AttentionModel(inputs, classes, columns, alone, within, named(weights))
